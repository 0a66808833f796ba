"""Batch jobs that compose operators into warehouse loads."""
