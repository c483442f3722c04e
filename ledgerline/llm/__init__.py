"""Operators that prepare a text corpus for training language models.

Every operator works on whole texts and whole tables. Nothing else in the
library imports this package.
"""
