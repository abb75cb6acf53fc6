"""Prepare text corpora for training language models: filter, deduplicate, mix, pack and store.

Conventions shared by all operators:

- Documents have an integer ``doc_id`` and a ``text``; null text is treated as an empty string.
- Texts are never truncated, and empty input produces empty output.
- Rows with the same id are assumed to be duplicates of one document.
- Operators that add columns overwrite existing columns of the same name and preserve all others.
"""
