"""countflow: hourly sensor-count analytics on Spark.

The package cleans raw directional counter exports and sectioned weather
reports, joins them to a holiday calendar, publishes validated tables and
hourly and daily feature datasets, profiles the counts, and fits, scores and
compares negative-binomial count models for many sites at once. Every step is
a DataFrame transformation that Spark plans and distributes.

Layout:

* ``sources``   - declared schemas, table readers and writers.
* ``functions`` - Column-level helpers (time parsing, calendar parts, labels,
  log-gamma and negative-binomial log likelihood, interval helpers).
* ``operators`` - DataFrame-to-DataFrame building blocks (reconciliation,
  report parsing, datasets, quality checks, warehouse tables, profiles,
  trend and seasonality analyses, model frames).
* ``models``    - negative-binomial fitting, prediction and comparison run as
  grouped Spark jobs.
* ``plans``     - end-to-end jobs that read a raw-table folder, run the
  operators and, where the job publishes a table, write it.
* ``streaming`` - Structured Streaming ingestion and incremental refresh.
"""

__version__ = "0.1.0"
