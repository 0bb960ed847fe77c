"""Operators that turn a raw text corpus into training data.

Each module holds one operator on plain DataFrames; ``jobs`` applies them to the
corpus tables with production settings.
"""
