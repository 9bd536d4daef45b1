"""Operators that prepare a text corpus for training: filtering, deduplication and mixing.

The rest of the library does not depend on this package.
"""
