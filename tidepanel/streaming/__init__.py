"""Structured Streaming jobs that incrementally update tables as workbooks and rows arrive."""
