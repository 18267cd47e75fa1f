"""Measure definitions and their evaluation for arbitrary groupings and filters."""
