"""Text preprocessing for language model training: ingestion, filtering, deduplication, mixing and tokenisation.

A documents DataFrame has `doc_id` (integer) and `text` columns, and may have others. Nothing else in the
library depends on this package.
"""
