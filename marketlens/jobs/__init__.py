"""Runnable report jobs: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables as ``<table>.parquet``. Run settings
come from :class:`marketlens.settings.RunSettings` (override the run day
with ``marketlens.run_day``). Jobs that publish a report compute it once into
a table of their own in the shared folder, write the dated report from it
and return that table, so the returned frame carries no long lineage and is
never affected by a later rerun replacing the report.
"""
