"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and returns the running query. Each
``stream_*`` job processes the files available in ``data_dir``, stops, and returns the stored
result. Calling it again with the same ``output_dir`` resumes from the checkpoint.
"""
