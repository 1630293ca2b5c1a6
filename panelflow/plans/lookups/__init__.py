"""Queries for the region file, the ratio files and unmatched lookup keys."""
