"""Structured Streaming jobs.

Each job streams a table's files, writes its checkpoint and results to ``output_dir``, and returns the
results so far. When restarted with the same ``output_dir``, it processes only new files. By default it
stops after processing all available data; with ``every="1 minute"`` it keeps running on that trigger interval.
"""
