"""Audience analyses: overlap, association rules, lookalikes and user panels."""
