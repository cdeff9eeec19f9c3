"""Corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

Unless documented otherwise, operators take a DataFrame with a bigint ``doc_id`` and a string
``text``. They follow three conventions: other columns pass through unless an output column of the
same name overwrites them, empty input produces empty output, and texts are processed in full.

Nothing else in the library imports this package.
"""
