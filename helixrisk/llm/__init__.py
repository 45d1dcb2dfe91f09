"""Operators that prepare a text corpus for language model training: filtering, deduplication, tokenization and layout.

Operators that pass text to Python workers set ``spark.sql.execution.arrow.maxBytesPerBatch`` to 2 MB unless it is
already configured. The setting is session-wide, so it also affects other queries.
"""
