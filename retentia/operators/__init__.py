"""Operators: DataFrame-to-DataFrame transformations that are independent of storage and I/O."""
