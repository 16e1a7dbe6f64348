"""Operators for preparing language-model training text at scale.

Tokenising, scoring, filtering and deduplicating documents. Every operator
takes a DataFrame of documents (an id column and a text column; other columns
are ignored) and returns a DataFrame keyed by that id. ``jobs`` holds the
ready-made jobs over a folder of tables.
"""
