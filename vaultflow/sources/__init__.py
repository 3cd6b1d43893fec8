"""Input tables, dimension builders and raw-log selection."""
