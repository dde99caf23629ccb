"""Typed scans of the stores and of landed API response pages."""
