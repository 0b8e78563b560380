"""Operators that prepare text corpora for language-model training.

Every module holds one operator with its own general interface, and the job that
applies it to the corpus tables.  Nothing outside this package imports it.
"""
