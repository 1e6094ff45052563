"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function on DataFrames and a job that applies it to the
tables of a data folder. Nothing else in the library imports this subpackage.
"""
