"""The jobs: one function per query, each taking ``(spark, data_dir)``."""
