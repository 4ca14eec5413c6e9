"""Operators that turn web pages, documents and embeddings into training data for language models.

Nothing else in quotemill depends on this package.
"""
