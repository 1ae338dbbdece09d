"""Corpus preparation for language-model training: filtering, deduplication, pseudonymisation, packing and search.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Other columns are ignored
or passed through, regardless of name. Nothing else in the library depends on this package.
"""
