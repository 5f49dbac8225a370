"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of documents, vectors or web
pages; ``queries`` binds them to the tables of a data folder.
"""
