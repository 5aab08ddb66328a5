"""Text preprocessing for language model training: deduplication, filtering, tokenization and vector search.

Operators take DataFrames with a ``text`` column; those that compare documents also require an integer ``doc_id``.
Spark handles partitioning, shuffles and joins; within a task, NumPy processes whole texts in batches of a few megabytes.
Nothing else in the library depends on this package.
"""
