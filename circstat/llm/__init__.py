"""Preparing large text corpora for training language models.

Each module holds one operation on documents, pages, vectors or chats, as
functions from DataFrames to DataFrames, plus a ``<name>_from_tables`` job.
Nothing outside this package imports it.
"""
