"""Query plans for the monthly series, covering each reconciliation step and the zone splits."""
