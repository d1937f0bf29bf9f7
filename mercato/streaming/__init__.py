"""Streaming ingestion."""

from mercato.streaming.landing import land_stream, read_landed, run_until_caught_up, sales_file_stream

__all__ = ["land_stream", "read_landed", "run_until_caught_up", "sales_file_stream"]
