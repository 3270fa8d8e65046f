"""Batch jobs. Each reads from one directory, writes its outputs to another and is safe to rerun."""
