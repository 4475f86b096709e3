"""Preparation of training corpora for language models.

Every module holds one operator with a general interface, plus a job that
runs it over a folder of Parquet tables.  Texts are always processed whole;
Spark partitions and shuffles the work and NumPy does the inner loops.
"""
