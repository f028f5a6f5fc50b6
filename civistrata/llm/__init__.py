"""Operators that turn a raw text corpus into training data for language models.

They share these conventions:

- The input is a DataFrame with a text, HTML or vector column, whose name is a parameter.
- Operators that add columns overwrite existing columns of the same name and preserve all others.
- Each input row is a separate document, even if its id is null or duplicated. Empty input produces empty output.
- Each module ends with a ``(spark, data_dir)`` entry point that runs its operator over an entire stored dataset.
"""
