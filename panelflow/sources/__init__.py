"""Readers for stored tables, user-supplied files and fetcher output."""
