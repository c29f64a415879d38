"""Structured Streaming jobs that keep tables up to date as files and rows arrive.

Each entry point takes ``(spark, data_dir, out_dir=None)``, processes all available input, and
returns its output table. Calling it again with the same ``out_dir`` resumes from the checkpoint.
All jobs accept two options: ``files_per_batch`` limits the micro-batch size, and ``every`` (such as
``"5 minutes"``) keeps the job running with that trigger interval.

If a job overwrites a stream's source table, the stream rebuilds its output from the new table so
that the two stay consistent.

No job sets a watermark, because listings can arrive weeks late and must not be dropped.
"""
