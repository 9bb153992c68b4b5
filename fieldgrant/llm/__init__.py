"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with an integer `doc_id` and a `text` column. `queries` applies each operator,
with its production parameters, to the tables in a data directory. The rest of the library does not
depend on this package or its extra Python dependencies.
"""
