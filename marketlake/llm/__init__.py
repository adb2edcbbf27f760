"""Preparing text corpora for language-model training: filters, deduplication, tokens, packing.

Operators take a ``documents`` DataFrame (columns ``doc_id`` and ``text``, any
others ignored) and return DataFrames.  ``jobs`` applies each of them to a
folder of tables; nothing else in the library imports this subpackage.
"""
