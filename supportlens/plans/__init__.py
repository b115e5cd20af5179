"""Reports and jobs, each a function of ``(spark, tables_dir, ...)``.

``tables_dir`` is the folder holding ``interactions.parquet``, ``agents.parquet``,
``csat_responses.parquet`` and ``followup_links.parquet``.
"""
