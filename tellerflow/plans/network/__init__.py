"""Graph analysis of account transfers and shared mobile devices."""
