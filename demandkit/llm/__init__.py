"""Operators that prepare a document corpus for language-model training.

Each module holds one operator over a table of documents (an id column and a
text column); ``queries`` applies them to the ``documents`` table of a folder.
A null text counts as an empty one unless an operator says otherwise, and
input columns that an operator does not name are ignored.
"""
