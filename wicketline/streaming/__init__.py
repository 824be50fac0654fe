"""Streaming: the file-stream ingest into raw and the scheduled refresh of every layer."""
