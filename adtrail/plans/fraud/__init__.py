"""Invalid traffic detection: clicks without impressions, click bursts, fraud rings and bots."""
