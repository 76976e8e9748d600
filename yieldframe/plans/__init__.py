"""Predefined jobs that combine sources, operators and models.

Functions that take ``(spark, data_dir)`` read the input tables in ``data_dir`` and run any upstream
steps they need. Those that write output also take an ``output_dir``, which defaults to a new directory
under the shared checkpoint directory. Each ``run_*`` function runs a single stage, reading the outputs
of earlier stages from a ``Workspace``.

Each ``*_sql`` module holds DuckDB reference queries for the corresponding job module, used by the tests.
"""
