"""Preparation of text corpora for training language models: filters, near-duplicate
and leak removal, personal data, main text of web pages, languages and tokens.

Every module holds one operator on DataFrames and a job of ``(spark, tables_dir)``
that applies it to the whole stored table.
"""
