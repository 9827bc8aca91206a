"""Streaming and incremental maintenance of the report totals."""
