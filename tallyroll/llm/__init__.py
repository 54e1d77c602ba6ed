"""Text preprocessing for LLM training: cleaning, deduplication, mixing and tokenization.

Operators take DataFrames with ``doc_id`` and ``text`` columns. They read only the columns they
specify, so other columns can have any name. Nothing outside this package depends on it.
"""
