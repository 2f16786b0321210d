"""Operators that prepare and score text for language-model training.

Every operator takes DataFrames with the columns it names (further columns are
ignored) and returns a DataFrame; the module of each says what nulls, empty texts
and repeated rows mean to it. Functions of ``(spark, root)`` apply an operator to
the tables under ``root``.
"""
