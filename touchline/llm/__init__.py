"""Operators that prepare text for training language models.

Each module holds one operator with its general interface, and one function
taking ``(spark, tables_dir)`` that applies it to a whole stored table.
"""
