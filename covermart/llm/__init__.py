"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (or web pages); the
rest of the library does not depend on this subpackage. ``queries`` has one
job per operator that reads its table from a folder.
"""
