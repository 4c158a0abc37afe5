"""Operators that prepare text corpora for training language models.

Each module holds one operator over a DataFrame of documents or chat turns:
quality rules, repeated-passage removal, near-duplicate grouping, secret
scanning, fingerprints, tokenization, chat formatting, sharding, packing and
token files.  ``jobs`` applies them to the tables of a data folder.
"""
