"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames and a job ``(spark, root)`` that
applies it to the tables of a dataset folder.
"""
