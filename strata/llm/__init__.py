"""Preparing text, web pages and embeddings as training data for language models.

Each operator is a function from DataFrames to a DataFrame. Texts are read whole,
in blocks of bounded size, inside Spark's tasks.
"""
