"""Operators that prepare text corpora for language-model training.

Each module holds one operator: its general function over any DataFrame, and a
``*_job`` function that applies it to the tables of a folder. Nothing outside
this package imports it.
"""
