"""Prepare text for training language models: filter, deduplicate, redact, mix and pack it.

Operators take a DataFrame of documents with ``doc_id`` and ``text``; some also need ``lang`` or
``source``. Nothing else in the library imports this package.
"""
