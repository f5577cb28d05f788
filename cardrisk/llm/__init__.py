"""Operators for preparing language-model training data.

Each module holds one operator over documents or embeddings; `queries` applies
them to the stored tables.  Text columns may be null (treated as empty) and
inputs may carry any other columns, which the operators ignore.
"""
