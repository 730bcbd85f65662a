"""Operators that turn crawled pages and raw documents into training data for language models.

Nothing else in the library depends on this package. See ``documents`` for the conventions that all operators share.
"""
