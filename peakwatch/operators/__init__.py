"""Reusable DataFrame transformations. Each handles all sites in one Spark plan."""
