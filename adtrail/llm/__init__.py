"""Operators that prepare text corpora, web pages and embeddings for training language models.

Nothing else in the library depends on this package. Operators read only the columns they reference explicitly, so
other columns may have any name. ``queries`` applies each operator to a directory of tables.
"""
