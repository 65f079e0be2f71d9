"""Structured Streaming jobs. Each resumes from its checkpoint in the warehouse."""
