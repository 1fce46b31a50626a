"""Reusable, fault-tolerant DataFrame patterns that handle data skew."""
