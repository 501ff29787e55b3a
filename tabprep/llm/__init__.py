"""Preparing text corpora and vectors for training language models, on Spark.

Every operator takes a DataFrame, reads only the columns it names and returns
a DataFrame. Row logic runs in Arrow batches inside tasks; Spark partitions,
shuffles and joins the rows. ``jobs`` applies the operators to the tables of a
folder.
"""
