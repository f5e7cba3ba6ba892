"""Batch jobs that read from input paths, write to output paths and are safe to rerun."""
