"""Idempotent batch jobs, each taking its inputs and an output folder."""
