"""Batch jobs, grouped by domain.

Every module has two layers. Composable transformations over typed DataFrames implement the
logic. Jobs, called as ``job(spark, source, output=None, **options)``, read their tables from
``source`` (a directory or an ``Inputs``), write to ``output`` if one is given, and return the
result. A ``.sql`` file named after a job contains the equivalent reference query.
"""
