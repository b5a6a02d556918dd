"""wellflow: PySpark jobs for public oil and gas well records.

The package loads state well extracts, report-style CSV files and database
tables; cleans well identifiers, dates, codes and volumes; joins wells and
leases to their monthly production; merges North Dakota and Montana into
common production and well-index layouts; and publishes Parquet, CSV and
catalog tables. Every job is a DataFrame plan of built-in Spark expressions.

Layout:

* ``wellflow.functions`` - column expressions (dates, volumes, API numbers).
* ``wellflow.sources`` / ``wellflow.sinks`` - readers and writers.
* ``wellflow.operators`` - reusable DataFrame operators (latest version per
  key, consecutive runs, connected components, nearest neighbours, report
  parsing, keyed merges).
* ``wellflow.plans`` - the jobs, one function per query taking
  ``(spark, data_dir)``.
* ``wellflow.streaming`` - Structured Streaming versions of the loads.
"""

__version__ = "0.1.0"
