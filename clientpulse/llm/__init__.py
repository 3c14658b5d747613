"""Preparing post and web text for language models: deduplication, search, packing, tokens, scoring.

Each module holds one operator on DataFrames; `queries` applies them to stored tables.
"""
