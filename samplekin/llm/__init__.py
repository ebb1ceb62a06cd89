"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that add columns
overwrite existing columns of the same name and preserve all others, regardless of their names.
Empty input produces empty output.
"""
