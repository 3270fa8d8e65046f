"""Readers and writers for raw feeds, stored tables and shared scratch space."""
