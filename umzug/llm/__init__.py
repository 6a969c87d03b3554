"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames and the job that applies it
to the tables ``documents``, ``pages``, ``benchmark`` or ``labels``.
"""
