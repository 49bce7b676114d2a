"""Streaming jobs that process a crawl while it runs.

Each job processes the files that have arrived since it last ran with the same ``output_dir``, then
updates and returns its stored table. Jobs can stop at any point without losing or duplicating data.
Jobs given a ``stop_file`` keep polling for new files until it exists.

Responses can arrive arbitrarily late and must still be counted, so no stream has a watermark.
None uses Spark's state store either: previously seen records are looked up in the stored tables.
"""
