"""Recommend nearby alternatives to a listing."""
