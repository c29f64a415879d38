"""Reusable DataFrame transformations for building jobs and queries.

All operators assume skewed data: one product, retailer or batch may hold a large share of the rows.
"""
