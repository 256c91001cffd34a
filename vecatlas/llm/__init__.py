"""Operators that prepare text and vectors for training language models.

Every operator takes a DataFrame and returns one. Intermediate results are
written as tables under ``spark.checkpoint.dir``, so a lost executor repeats
only the tasks it held and no lineage grows with the number of rounds.
"""
