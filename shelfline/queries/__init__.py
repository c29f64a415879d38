"""Read-only reports and checks. Each takes ``(spark, data_dir)`` and its own options."""
