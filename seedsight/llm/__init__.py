"""Operators that prepare text collections as training data.

Each module holds one operator as ``DataFrame -> DataFrame`` functions with
general column names, and a query that applies it to the ``documents`` table.
"""
