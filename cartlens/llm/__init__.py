"""Operators that turn a raw document table into training data for language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
stored ``documents`` table.
"""
