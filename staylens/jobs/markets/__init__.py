"""Price, demand and supply metrics by city and geographic area."""
