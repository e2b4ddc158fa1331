"""Prepare text corpora for language model training.

Documents are rows with an integer `doc_id` and a `text` column. Operators read only their documented columns, so other
columns may have any name. Operators that filter or repeat documents pass all columns through unchanged.
Nothing else in the library depends on this package.
"""
