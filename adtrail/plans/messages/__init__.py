"""Jobs on raw messages: publishing, parsing, backfill, repair and monitoring of the log."""
