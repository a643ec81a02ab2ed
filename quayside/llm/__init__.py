"""Transformations that turn a document corpus into training data for language models.

Each document has an integer ``doc_id`` and a ``text``; null text is treated as empty. Transformations that add columns
overwrite existing columns of the same name and preserve the rest. Empty input gives empty output.
"""
