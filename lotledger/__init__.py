"""Spark jobs that turn published spreadsheets of property sales into clean tables and market metrics."""
