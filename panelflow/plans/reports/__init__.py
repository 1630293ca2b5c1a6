"""Query plans for report runs, from run parameters to CSV output."""
