"""Operators that turn a raw text corpus into training data for language models.

Documents have an integer `doc_id` and a `text` column. Throughout this package, words are
delimited by ASCII whitespace and null text is treated as empty. Nothing else in the library
depends on this package.
"""
