"""Preparation of text corpora for language-model training.

Each module holds one operator (DataFrame in, DataFrame out); ``jobs`` applies
them with production parameters to the tables of a data folder.
"""
