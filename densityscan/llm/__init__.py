"""Preparation of text for training language models, on Spark DataFrames.

One module per operation: quality rules, near-duplicate and line
deduplication, benchmark decontamination, language identification, personal
data, URL lists, source mixing, sharding and chat formatting. ``queries`` holds
ready-made jobs over a folder of tables.
"""
