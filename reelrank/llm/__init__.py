"""Operators that turn crawled text into training data.

Each module holds one operator: a function from DataFrames to a DataFrame.
``queries`` applies them to the tables of a data folder.  Nothing else in
the library imports this package.
"""
