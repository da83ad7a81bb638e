"""Text corpus preparation for language model training: extraction, filtering, deduplication, scoring and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Nothing else in the
library depends on this package.
"""
