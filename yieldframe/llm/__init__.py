"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this subpackage. Unless documented otherwise, each operator reads ``doc_id``
and ``text``, ignores all other columns regardless of name, treats null text as empty, and returns no rows for empty
input.
"""
