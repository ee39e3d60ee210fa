"""User journey analyses: sessions, funnels and attribution."""
