"""Maintenance of the two sinks: audits, repairs, compaction, retention and erasure."""
