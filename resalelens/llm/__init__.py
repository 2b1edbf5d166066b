"""Operators that prepare web text for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame; `queries`
applies them to the landed tables with production parameters.
"""
