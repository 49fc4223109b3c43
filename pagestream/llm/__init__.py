"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames and the job that applies it to
the tables of a data folder (``documents``, ``labels``, ``benchmark``,
``embeddings``).
"""
