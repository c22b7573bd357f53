"""Preparing text, pages and embeddings for language-model training.

Each module holds one operator over DataFrames and the ``*_job(spark, source_dir)``
functions that apply it to the tables of a source folder.
"""
