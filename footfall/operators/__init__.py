"""Reusable DataFrame transformations that handle key skew and return exact results."""
