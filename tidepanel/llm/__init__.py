"""Operators that prepare text corpora for training language models.

Each takes and returns DataFrames; `queries` applies them to the tables in a data directory. This
subpackage depends on the library's shared helpers, and nothing else in the library imports it.
"""
