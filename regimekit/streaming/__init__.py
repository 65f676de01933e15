"""Structured Streaming variants of the loader, bronze and monthly jobs."""
