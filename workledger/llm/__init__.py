"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its general interface and one job that
applies it to a stored table: ``job(spark, base)``.
"""
