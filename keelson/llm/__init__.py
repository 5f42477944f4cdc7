"""Operators that prepare document corpora for training language models.

Every operator takes DataFrames and returns a DataFrame keyed by document id,
so it can be used alone or as a stage of a pipeline.  Operators that need a
result more than once write it under the session's ``spark.checkpoint.dir``.
"""
