"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or
conversations; ``queries`` applies them to stored tables.
"""
