"""Batch jobs that write tables and exports.

Each entry point takes ``(spark, data_dir, out_dir=None)`` plus job-specific options, and returns
its main result. See :class:`shelfline.sources.warehouse.Warehouse` for how the directories are used.
"""
