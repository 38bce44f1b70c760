"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. ``queries`` applies it to stored tables.
All operators decode invalid UTF-8 bytes as the replacement character U+FFFD.
"""
