"""Datasets for the report pages.

Each report takes a derived or stored model, and most take the page's slicers. "The latest month"
means the latest month after the slicers are applied.
"""
