"""Operators for preparing text corpora: archives, extraction, filtering, dedup, mixing, tokens.

``queries`` holds the named jobs over the input tables; every other module is
one operator with its own general interface.
"""
