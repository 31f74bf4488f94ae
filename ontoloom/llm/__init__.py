"""Text corpus preparation for language-model training: filtering, deduplication, scrubbing, encoding and packing.

Operators take DataFrames with ``doc_id`` and ``text`` columns and return DataFrames. Nothing outside this package
depends on it.
"""
