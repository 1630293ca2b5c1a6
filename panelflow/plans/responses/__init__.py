"""Query plans for the stored responses from the statistics service."""
