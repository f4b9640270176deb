"""Operators that prepare text corpora for training language models.

An operator's result columns replace columns of the same names in its input. Names that
start with an underscore are reserved.
"""
