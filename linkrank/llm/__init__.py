"""Preparation of text corpora for training language models.

Every module holds one operator over a DataFrame of documents (or vectors, or
chat turns) and the job that runs it over the stored tables.
"""
