"""Readers and writers: text formats, topics and stored tables."""
