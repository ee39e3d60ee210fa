"""Models trained on the history and evaluated on a later holdout period."""
