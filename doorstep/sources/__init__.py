"""Readers and writers for crawl tables, CSV, id and HTML files, and incrementally updated tables.

No writer in this package overwrites or deletes the output of an earlier execution.
"""
