"""Reports on the event history: products, users, reach and traffic."""
