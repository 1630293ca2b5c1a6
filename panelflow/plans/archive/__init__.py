"""Queries over the observation archive and its revisions."""
