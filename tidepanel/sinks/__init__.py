"""Sinks with atomic commits, so an interrupted job can be safely rerun."""
