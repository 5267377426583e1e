"""Preparing text, pages and embeddings as training data.

Each module holds one operator on DataFrames; :mod:`skein.llm.jobs` applies
them to the tables of a data set folder.
"""
