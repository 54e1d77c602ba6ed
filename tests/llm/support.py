"""Helpers and synthetic texts for testing with small corpora."""

import re
from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame

from tallyroll.llm.queries import load_job_sql
from tests.support.compare import assert_same_table

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()

# Column names that the operators use internally.
COLLIDING_NAMES = """
    size copies kept words lines line node component count row rows rank key token home docs plan
    listed text_hash n_tokens n_words ids spans payload digest content page tags target a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Ünï cödé  spaces\u0085 and 💳 中文 é \x00\x1c end ",
    "it's we'LL  two   spaces\n\n\nlines \n <|endoftext|> a<|endoftext|>b  <|endoftext|",
]


def random_text(rng: Random, n_words: int, per_line: int = 12) -> str:
    """Generate lines of random words in which repeated 5-grams are unlikely."""
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, n_words, per_line)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def assert_matches_sql(result_df: DataFrame, job_name: str, source: str) -> None:
    """Assert that the result matches the job's SQL run in DuckDB, ignoring extra columns."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        expected = connection.sql(load_job_sql(job_name)).to_arrow_table()
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)
