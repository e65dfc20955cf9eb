"""Operators that prepare a text corpus for training language models.

They expect documents with the columns ``doc_id`` (an integer) and ``text``, and vectors with
``vec_id`` and ``embedding``. Nothing else in the library depends on this package.
"""
