"""Preparation of text corpora for training language models.

Each module holds one operator: a function from DataFrame to DataFrame with
its parameters as arguments. ``jobs`` applies them to a folder of tables.
Nothing outside this package and the corpus pipeline imports it.
"""
