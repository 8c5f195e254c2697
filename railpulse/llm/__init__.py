"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the job that applies it to a folder of
tables (``documents``, ``labels``, ``conversations``).  Nothing else in the
library depends on this package.

Texts are cut into words by one rule everywhere: a word is a run of
characters other than the space and the five ASCII line and tab controls.
"""
