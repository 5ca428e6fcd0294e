"""Operators that prepare text and vectors for training language models.

Every operator takes and returns DataFrames and works on tables of any size;
Python inside tasks sees bounded slices of texts as flat byte arrays
(``byte_spans``). Nothing else in the library depends on this package.
"""
