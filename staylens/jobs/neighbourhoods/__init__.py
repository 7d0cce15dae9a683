"""Assign listings to neighbourhood polygons, and report on both."""
