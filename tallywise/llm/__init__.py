"""Text corpus preparation for language-model training: filtering, deduplication, scoring, formatting and packing.

The operators take DataFrames with fixed column names, such as `doc_id` and `text`, and ignore all other
columns. `queries` applies each of them to a data directory. Nothing else in the library depends on this package.
"""
