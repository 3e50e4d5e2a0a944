"""Operators for preparing language-model training data.

Each module holds one operator with its own interface over a documents or
pages table, and a function of ``(spark, folder)`` that applies it to the whole
table of that folder.  Nothing outside this subpackage imports it.
"""
