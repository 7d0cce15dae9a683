"""Incrementally update tables as newer records arrive."""
