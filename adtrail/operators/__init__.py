"""Skew-resistant DataFrame operators shared across jobs. None concentrates a hot key in a single task."""
