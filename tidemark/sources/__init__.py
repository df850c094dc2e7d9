"""Readers and writers at the edges of the jobs."""

from tidemark.sources.landed import read_landed, LANDED_TABLES

__all__ = ["read_landed", "LANDED_TABLES"]
