"""Operators that prepare text corpora for training language models.

Texts are handled as Arrow batches inside Spark tasks; Spark partitions,
shuffles and joins everything else.
"""
