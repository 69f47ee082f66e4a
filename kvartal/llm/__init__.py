"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to the tables of a data folder.
"""
