"""Preparing text corpora for training: classifiers, filters, duplicates, tokens.

Nothing else in the library imports this subpackage.
"""
