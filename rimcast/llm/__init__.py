"""Operators that prepare a text corpus for training a language model.

Documents are rows with a ``text`` column and, for operators that need an identifier, an integer ``doc_id``.
Operators that return documents preserve other columns, but overwrite any with the same name as an output column.
"""
