"""Batch operators that take and return DataFrames.

The operators share three schemas:

* points: ``id bigint, x double, y double``
* vectors: ``id bigint, coords array<double>``, all with the same dimension
* elements: ``seq bigint, item bigint``

Values must be non-null and finite. ``id`` and ``seq`` must be unique unless a function documents that it
accepts redelivered rows. A ``by`` argument lists grouping columns; each group is processed independently.
"""
