"""Statistical models of the corrected series, fitted for all series at once."""
