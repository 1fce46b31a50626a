"""Built-in analyses of a data directory, each a function of ``(spark, folder)`` that returns a DataFrame.

They apply the operators and jobs to the tables in ``sources.tables``. Settings are keyword arguments,
most with defaults from ``standard``. Analyses that write files use a new directory on shared storage
unless ``output`` is given. ``catalog`` runs any of them by name. Each module has a companion ``_sql``
module with DuckDB reference queries that give the tests the expected results at the default settings.
"""
