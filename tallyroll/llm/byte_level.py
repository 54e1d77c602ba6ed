"""Detect byte-level BPE tokenizers and split texts into chunks that tokenize independently.

Most words in a batch are duplicates, so each distinct word is tokenized only once.
"""

import numpy as np
import pyarrow as pa

from tallyroll.llm.ragged import dictionary_encode_slices, flatten_bytes

# Larger batches have a higher proportion of duplicate words.
CHUNK_BATCH_BYTES = 12 * 2**20

# Lookup table of the bytes that can end a UTF-8 whitespace character.
IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


def is_byte_level(config: dict) -> bool:
    """Check for a plain byte-level BPE tokenizer, for which :func:`split_into_chunks` is exact."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def split_into_chunks(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts before each space that follows non-whitespace; no token spans that boundary.

    Returns the chunks' dictionary indices, each text's offset into those indices, and the
    dictionary of distinct chunks.
    """
    data, offsets = flatten_bytes(column)
    is_start = data == ord(" ")
    is_start[1:] &= ~IS_WHITESPACE_END_BYTE[data[:-1]]
    is_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_start)
    indices, dictionary = dictionary_encode_slices(data, starts)
    return indices, np.searchsorted(starts, offsets), dictionary.cast(pa.string())
