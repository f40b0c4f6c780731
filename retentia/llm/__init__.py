"""Operators that turn a raw text corpus into training data for language models.

This package depends on the library's shared helpers, but the rest of the library does not import it.
``retentia.llm.jobs`` applies each operator to a directory of tables.
"""
