"""Summaries and audits of the monthly series."""
