"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with integer id and text columns, by default ``doc_id`` and ``text``.
Null text is treated as empty, and text is never truncated. Operators read only the specified columns,
so other columns may have any name. ``queries`` applies each operator to a directory of tables.
"""
