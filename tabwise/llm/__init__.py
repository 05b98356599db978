"""Preparation of text, chat, page and embedding tables for language-model training.

Each module holds one operator with a general interface over DataFrames and the
job that applies it to a data folder with its production parameters. Nothing
else in the library imports this package.
"""
