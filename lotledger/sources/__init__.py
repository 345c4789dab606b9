"""Readers and writers for listing pages, downloads, workbooks, CSV files and stored tables."""
