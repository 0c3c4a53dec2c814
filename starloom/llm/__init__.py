"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` has the
functions that apply them to a folder of tables.
"""
