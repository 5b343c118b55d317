"""Operators that turn a text corpus into training data: filter, deduplicate, tokenize and pack.

The input is a DataFrame of documents with ``doc_id`` and ``text``. Reporting operators ignore all
other columns; operators that filter or transform documents pass them through unchanged,
regardless of their names. Empty input produces an empty result with the usual schema.
"""
