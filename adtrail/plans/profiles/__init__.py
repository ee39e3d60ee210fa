"""Queries against the keyed store: lookups, scans, exports and request screening."""
