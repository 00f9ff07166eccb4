"""Operators that turn a raw text corpus into training data.

Each module holds one operator of DataFrames; ``jobs`` applies them to whole
tables of a data folder. Nothing else in the library imports this package.
"""
