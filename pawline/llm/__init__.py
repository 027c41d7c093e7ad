"""Operators for preparing language-model training data on Spark: exact and near
deduplication, language identification, quality rules, pseudonyms, main-text
extraction, source mixing, conversation formatting and sequence packing.

Each operator takes DataFrames and column names and reads only the columns it
names, so further columns of its input never clash with its own.
"""
