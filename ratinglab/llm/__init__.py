"""Preparing text corpora for training language models.

Each module holds one operator as plain functions over DataFrames; ``queries`` applies them
to a folder of tables. Unless a docstring says otherwise, a null text counts as an empty
one, an empty table gives an empty result with the same columns, and columns an operator
does not use may have any name.
"""
