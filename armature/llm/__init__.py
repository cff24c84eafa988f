"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
them to whole corpus tables.  Nothing else in the library imports this package.
"""
