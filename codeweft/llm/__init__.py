"""Operators that prepare text corpora for training language models.

Each takes and returns DataFrames; :mod:`codeweft.llm.queries` applies them to stored tables.
Nothing else in the library depends on this subpackage.
"""
