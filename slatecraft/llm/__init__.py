"""Prepare text for language model training: filter, deduplicate, tokenize, pack and store.

Documents are rows with an integer `doc_id` and a `text` column. Throughout this package, null text
is treated as empty, and *words* are delimited by ASCII whitespace. Operators that add columns
overwrite existing columns of the same name and preserve all others.
"""
