"""Structured Streaming jobs. Each stores its checkpoint and output under one directory.

Restarting a job with the same directory resumes it without data loss or duplicates.
"""
