"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions of DataFrames, plus ``*_job(spark, folder)`` forms
that apply it to the tables of a data folder. Tokenizer files are read from the folder passed
as ``tokenizer_dir``, which defaults to the environment variable ``TOKENIZER_DIR``.
"""
