"""Preparation of language-model training data.

Each module holds one operator over DataFrames; :mod:`ratecraft.llm.jobs` applies them to
the tables of a data folder. Nothing else in the library depends on this subpackage.
"""
