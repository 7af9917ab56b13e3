"""Operators that turn a raw text corpus into training data for a language model.

Spark handles partitioning, aggregation and joins; per-document processing runs on NumPy arrays
inside tasks. Each operator reads only the columns listed in its docstring, so extra columns never
cause name collisions. Filter operators pass all input columns through unchanged.
"""
