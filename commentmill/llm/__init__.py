"""Operators that prepare a large text corpus for language-model training.

All operators read documents with ``doc_id`` and ``text`` columns and ignore columns they do not reference, so input
columns never collide with the ones they create. Nothing else in the library depends on this package.
"""
