"""Readers and writers: stored tables, request logs and catalog versions."""
