"""Text corpus preparation for language model training: filtering, deduplication, scoring, tokenization and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column; :mod:`fareguard.llm.jobs`
runs each one on a data directory. Nothing else in the library depends on this package.
"""
