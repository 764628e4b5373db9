"""Operators that turn a text corpus into language-model training data.

Each module holds one operator over DataFrames; ``queries`` applies them to
the tables of a folder. Nothing outside this package imports it.
"""
