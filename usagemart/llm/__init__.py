"""Operators that turn raw web text into training data for language models.

Every operator takes DataFrames and column names and runs as Spark jobs; the
module-level ``job`` functions apply them to a folder of tables
(``documents``, ``benchmark``, ``pages``, ``labels``).
"""
