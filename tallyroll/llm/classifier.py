"""Document scoring with co-training (Blum and Mitchell, 1998).

One classifier uses the *content* view: a document's words and symbols. The other uses the *page*
view: metadata columns, size and layout, but no words. In each round both score all unlabelled
documents, and each adds a sample of its high-confidence predictions to the other's training set
as pseudo-labels. A labelled holdout set is used to calibrate and weight the two views.

Features and scores are computed on executors. Only the bounded training samples are collected.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.llm.corpus import texts
from tallyroll.llm.logistic import (
    BIAS_INDEX,
    N_FEATURES,
    FeatureSets,
    apply_calibration,
    fit_calibration,
    fit_weights,
    sigmoid,
)
from tallyroll.llm.ragged import (
    is_run_start,
    to_binary_array,
    split_batches,
    flatten_bytes,
    hash_words,
    row_numbers,
    mix64,
)
from tallyroll.sources.workspace import materialize, passing_steps

VIEWS = ("content", "page")

# Token class of each byte: separator (0), word character (1) or symbol (2).
TOKEN_CLASSES = np.array(
    [
        1 if code > 127 or chr(code).isalnum() else 0 if code <= 32 else 2
        for code in range(256)
    ],
    np.uint8,
)
# Word prefixes are also used as features, so the model generalizes across inflected forms.
STEM_BYTES = (5, 7)
# Layout features are the fraction of a page's bytes in each of these classes.
LAYOUT_CLASSES = (
    b"\n",
    b" \t",
    b"0123456789",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b".,;:!?'\"()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
# Each page metric is binned on a log scale at fine, medium and coarse resolution.
BIN_WIDTHS = np.array([0.25, 0.7, 2.0])

# Every Nth labelled row is held out for calibration.
CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Hyperparameters for a co-training run.

    Per label column, at most ``max_labelled`` labelled rows are collected. Each of the ``rounds``
    adds about ``per_round`` pseudo-labels per view, from predictions at or above ``confidence``.
    """

    rounds: int = 3
    max_labelled: int = 8_000
    per_round: int = 500
    confidence: float = 0.95
    seed: int = 0


@dataclass(frozen=True)
class CoTrainingModel:
    """Model for one label column: per-view weights and calibration, plus ensemble coefficients."""

    weights: dict[str, np.ndarray]
    calibrations: dict[str, np.ndarray]
    combination: np.ndarray

    def probabilities(self, features: dict[str, FeatureSets]) -> list[np.ndarray]:
        """Return the combined probability of the label, followed by each view's probability."""
        log_odds = _predict_view_log_odds(features, self.weights, self.calibrations)
        return [
            *map(sigmoid, (apply_calibration(log_odds, self.combination), *log_odds.T))
        ]


def co_train_scores(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = ("quality",),
    metadata_cols: Sequence[str] = ("source", "lang"),
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Score every row (doc_id, text and ``metadata_cols``) for each binary label column.

    Returns doc_id and, per target, the combined probability ``TARGET_score`` and the per-view
    ``TARGET_content`` and ``TARGET_page``. The result does not depend on the partitioning.

    Null text is treated as empty, null metadata is its own category, and texts are never
    truncated. Rows without an id are scored but not trained on. Duplicate rows get equal scores.
    Null, conflicting and unmatched labels are ignored; with no usable labels, all scores are 0.5.
    Other columns are ignored, and empty input produces empty output.
    """
    with passing_steps(docs.sparkSession) as persist_result:
        features = materialize(
            extract_features(docs, metadata_cols), compression="zstd"
        )
        valid_labels = materialize(
            _get_consistent_labels(labels, targets).join(features, "doc_id", "semi")
        )
        initial_labels = valid_labels.withColumn("teacher", F.lit(""))
        train_sets = {
            target: _collect_training_sample(
                initial_labels,
                features,
                {(target,): settings.max_labelled},
                settings.seed,
            )
            for target in targets
        }
        models = {target: _fit_model(train_sets[target]) for target in targets}

        quotas = _pseudo_label_quotas(train_sets, settings.per_round)
        for round_num in range(1, settings.rounds + 1):
            pseudo_labels = _select_pseudo_labels(
                _score(features, models), targets, settings.confidence
            )
            pseudo_labels = materialize(
                pseudo_labels.join(valid_labels, ["doc_id", "target"], "anti")
            )
            sample = _collect_training_sample(
                pseudo_labels, features, quotas, settings.seed + round_num
            )
            for target in targets:
                new_rows = sample.filter(pc.field("target") == target).cast(
                    train_sets[target].schema
                )
                train_sets[target] = pa.concat_tables([train_sets[target], new_rows])
                models[target] = _fit_model(train_sets[target])
        return persist_result(_score(features, models))


def extract_features(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Return (doc_id, content, page) rows, with each view's feature indices packed as binary."""
    tags = F.array(*(F.xxhash64(F.lit(name), name) for name in metadata_cols)).cast(
        "array<long>"
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, offsets = _hash_terms(batch["text"])
            content = _build_feature_sets(hashes, offsets)
            lexical_diversity = pc.binary_length(content).to_numpy() / (
                4 * np.diff(offsets) + 4
            )
            tag_hashes = (
                batch["tags"]
                .flatten()
                .to_numpy()
                .reshape(batch.num_rows, len(metadata_cols))
            )
            page = mix64(
                np.column_stack(
                    (tag_hashes, _layout_bins(batch["text"], lexical_diversity))
                )
            )
            page = _build_feature_sets(
                page.ravel(), np.arange(batch.num_rows + 1) * page.shape[1]
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "content": content, "page": page}
            )

    schema = "doc_id long, content binary, page binary"
    return texts(docs, tags.alias("tags")).mapInArrow(extract, schema)


def _hash_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's words, along with any stems shorter than the full word."""
    hashes, offsets = hash_words(column, TOKEN_CLASSES, STEM_BYTES)
    hashes_by_word = hashes.reshape(-1, 1 + len(STEM_BYTES))
    is_term = hashes_by_word != hashes_by_word[:, :1]
    is_term[:, 0] = True
    term_indices = np.flatnonzero(is_term)
    return hashes[term_indices], np.searchsorted(term_indices, offsets)


def _build_feature_sets(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build each row's binary features: one per term present, and another if the term repeats.

    Long texts often contain a predictive word once by chance, but rarely twice.
    """
    bounds = np.arange(len(offsets)) * N_FEATURES
    flat_indices = np.sort(
        row_numbers(offsets) * N_FEATURES + (hashes % N_FEATURES).astype(np.int64)
    )
    is_first = is_run_start(flat_indices)
    repeat_indices = flat_indices[~is_first & np.roll(is_first, 1)] ^ (N_FEATURES - 1)
    flat_indices = np.sort(
        np.concatenate(
            (flat_indices[is_first], repeat_indices, bounds[:-1] + BIAS_INDEX)
        )
    )
    flat_indices = flat_indices[is_run_start(flat_indices)]
    return to_binary_array(
        (flat_indices % N_FEATURES).astype(np.uint32),
        np.searchsorted(flat_indices, bounds),
    )


def _layout_bins(column: pa.Array, lexical_diversity: np.ndarray) -> np.ndarray:
    """Return one id per page, metric and bin width, encoding both the metric and its bin."""
    data, offsets = flatten_bytes(column)
    counts = np.array(
        [np.bincount(page, None, 256) for page in np.split(data, offsets[1:-1])]
    )
    size = np.diff(offsets) + 1
    fractions = [
        counts[:, list(chars)].sum(axis=1) / size + 1e-3 for chars in LAYOUT_CLASSES
    ]
    log_metrics = np.log2(np.column_stack((size, lexical_diversity, *fractions)))
    bins = (
        np.floor(log_metrics[:, :, None] / BIN_WIDTHS)
        .astype(np.int64)
        .reshape(len(size), -1)
    )
    return bins * bins.shape[1] + np.arange(bins.shape[1])


def _get_consistent_labels(labels: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Unpivot labels to (doc_id, target, label) rows, dropping null, invalid or conflicting ones."""
    pairs = [
        F.struct(
            F.lit(target).alias("target"), F.col(target).cast("int").alias("label")
        )
        for target in targets
    ]
    return (
        labels.select(F.col("doc_id").cast("long"), F.inline(F.array(*pairs)))
        .where("label IN (0, 1)")
        .groupBy("doc_id", "target")
        .agg(F.when(F.min("label") == F.max("label"), F.min("label")).alias("label"))
        .where("label IS NOT NULL")
    )


def _pseudo_label_quotas(
    train_sets: dict[str, pa.Table], per_round: int
) -> dict[tuple, int]:
    """Compute sample sizes per (target, view, label) that match the ground-truth class balance."""
    quotas = {}
    for target, train_set in train_sets.items():
        positive_rate = (train_set["label"].to_numpy().sum() + 1) / (
            train_set.num_rows + 2
        )
        for view in VIEWS:
            quotas[target, view, 0] = math.ceil((1 - positive_rate) * per_round)
            quotas[target, view, 1] = math.ceil(positive_rate * per_round)
    return quotas


def _select_pseudo_labels(
    scores: DataFrame, targets: Sequence[str], confidence: float
) -> DataFrame:
    """Return (doc_id, target, teacher, label) rows for each view's high-confidence predictions."""

    def build_prediction(target: str, view: str) -> Column:
        prob = F.col(f"{target}_{view}")
        label = (
            F.when(prob >= confidence, 1).when(prob <= 1 - confidence, 0).alias("label")
        )
        return F.struct(
            F.lit(target).alias("target"), F.lit(view).alias("teacher"), label
        )

    predictions = F.array(
        *(build_prediction(target, view) for target in targets for view in VIEWS)
    )
    return scores.select("doc_id", F.inline(predictions)).dropna()


def _collect_training_sample(
    candidates: DataFrame, features: DataFrame, quotas: dict, seed: int
) -> pa.Table:
    """Collect a seeded, stratified sample of the candidates, joined with their features.

    Candidates are materialized (doc_id, target, teacher, label) rows, and quota keys are a prefix
    of (target, teacher, label). Each stratum is downsampled to about twice its quota before
    ranking, which bounds the number of rows a task has to rank.
    """
    strata = ["target", "teacher", "label"][: len(next(iter(quotas)))]
    quota = stratum_size = F.lit(0)
    for *key, count in candidates.groupBy(*strata).count().collect():
        in_stratum = F.struct(*strata) == F.struct(*map(F.lit, key))
        quota = F.when(in_stratum, quotas.get(tuple(key), 0)).otherwise(quota)
        stratum_size = F.when(in_stratum, count).otherwise(stratum_size)
    sample_key = F.xxhash64(F.lit(seed), "doc_id") / 2.0**64 + 0.5
    rank = F.row_number().over(
        Window.partitionBy(*strata).orderBy(sample_key, "doc_id")
    )
    downsampled = candidates.where(sample_key * stratum_size <= 2 * quota + 50)
    sample = downsampled.withColumn("rank", rank).where(F.col("rank") <= quota)
    key_cols = ["target", "teacher", "label", "doc_id"]
    views = F.max(F.struct(*VIEWS)).alias("views")
    examples = (
        features.join(F.broadcast(sample), "doc_id").groupBy(*key_cols).agg(views)
    )
    sort_keys = [(name, "ascending") for name in key_cols]
    return examples.select(*key_cols, "views.*").toArrow().sort_by(sort_keys)


def _fit_model(examples: pa.Table) -> CoTrainingModel:
    """Fit each view on ground truth and the other's pseudo-labels, then calibrate on a holdout."""
    labels = examples["label"].to_numpy().astype(float)
    teachers = examples["teacher"].to_numpy()
    is_holdout = (teachers == "") & (np.arange(len(labels)) % CALIBRATION_STRIDE == 0)

    def select_features(view: str, mask: np.ndarray) -> FeatureSets:
        return FeatureSets.of(examples[view].filter(mask).combine_chunks())

    weights = {}
    calibrations = {}
    holdout = {view: select_features(view, is_holdout) for view in VIEWS}
    for view in VIEWS:
        is_train = ~is_holdout & (teachers != view)
        weights[view] = fit_weights(select_features(view, is_train), labels[is_train])
        calibrations[view] = fit_calibration(
            holdout[view].margins(weights[view]), labels[is_holdout]
        )
    log_odds = _predict_view_log_odds(holdout, weights, calibrations)
    return CoTrainingModel(
        weights, calibrations, fit_calibration(log_odds, labels[is_holdout])
    )


def _predict_view_log_odds(
    features: dict[str, FeatureSets], weights: dict, calibrations: dict
) -> np.ndarray:
    log_odds = [
        apply_calibration(features[view].margins(weights[view]), calibrations[view])
        for view in VIEWS
    ]
    return np.column_stack(log_odds)


def _score(features: DataFrame, models: dict[str, CoTrainingModel]) -> DataFrame:
    score_cols = [
        f"{target}_{suffix}" for target in models for suffix in ("score", *VIEWS)
    ]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "content"):
            view_features = {view: FeatureSets.of(batch[view]) for view in VIEWS}
            scores = [
                prob
                for model in models.values()
                for prob in model.probabilities(view_features)
            ]
            yield pa.record_batch([batch["doc_id"], *scores], ["doc_id", *score_cols])

    schema = ", ".join(["doc_id long", *(f"`{name}` double" for name in score_cols)])
    return features.mapInArrow(score, schema)
