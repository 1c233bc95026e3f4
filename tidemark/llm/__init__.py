"""Operators that prepare training data for language models from a table of documents.

Every operator takes a DataFrame with at least ``doc_id`` and ``text``; other
columns are ignored, whatever their names.
"""
