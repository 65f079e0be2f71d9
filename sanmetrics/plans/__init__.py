"""Batch jobs that combine operators to keep a warehouse up to date. Each is safe to rerun."""
