"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame with an id and a text column, reads no other column of it, and
works on whole texts. ``jobs`` applies each one to the ``documents`` table.
"""
