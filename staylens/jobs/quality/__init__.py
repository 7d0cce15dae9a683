"""Data quality checks for missing, duplicate and inconsistent values."""
