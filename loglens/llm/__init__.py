"""Preparing text corpora for language-model training.

Each module holds one operator of general use; ``jobs`` applies them to the
tables of a data folder.
"""
