"""I/O for Parquet tables, crawl folders, JSON and CSV exports, databases and the run log."""
