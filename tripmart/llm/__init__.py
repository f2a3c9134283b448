"""Operators for preparing LLM training data: filtering, deduplication, search, mixing and tokenization.

Inputs are DataFrames with ``doc_id`` and ``text`` columns, or with vectors. ``queries`` runs each operator on a
directory of tables; see this package's ``README.md`` for an overview. The rest of the library does not depend on
this package.
"""
