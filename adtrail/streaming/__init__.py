"""Structured Streaming jobs. All resume from checkpoints with exactly-once semantics and never drop late events."""
