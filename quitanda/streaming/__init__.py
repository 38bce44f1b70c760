"""Streaming jobs that incrementally update reports and tables.

Rows can arrive months late and must still be counted, so no job uses a watermark. Results do not
depend on arrival order, micro-batch boundaries or restarts.

Each ``start_`` function takes streaming DataFrames from any source and returns the running query.
Each ``stream_`` function runs that query on a Parquet directory until all available data is
processed, then returns the stored result. Both resume where they stopped when called again with
the same ``folder``.
"""
