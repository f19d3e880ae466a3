"""Operators that turn raw text tables into training data for language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of an input folder. Nothing else in the library imports this package.
"""
