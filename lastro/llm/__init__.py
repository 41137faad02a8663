"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes a DataFrame with an integer ``doc_id`` and a ``text``
column. It ignores all other columns, regardless of name, and treats null text as an empty string.
"""
