"""Operators that prepare text documents as training data for language models.

Each module holds one operator over a table of documents with at least the
columns doc_id and text. `queries` applies them to the documents table of a
data folder. Operators read only the columns they name, so further columns
never clash with theirs.
"""
