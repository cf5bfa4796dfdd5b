"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. `jobs` applies each of them to a
folder of tables; the other modules hold one operator each.
"""
