"""Support interaction analytics on Spark.

The package turns raw merchant-support contact logs (email, call and chat) into
recontact, cost, demand, satisfaction and data-quality reports. Every report is a
lazy Spark DataFrame built from Spark's own relational operators:

- ``sources``: declared schemas, table readers and the ingest jobs that validate,
  quarantine and de-duplicate raw extracts.
- ``functions``: small column expressions shared by many reports (calendar
  periods, safe ratios, score intervals).
- ``operators``: reusable DataFrame -> DataFrame stages (current versions, issue
  threads and their gaps, exact quantiles, budget allocation, graph components,
  sessions, value runs).
- ``plans``: the reports themselves, each a function of ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming jobs over arriving contact rows.
"""

__version__ = "0.1.0"
