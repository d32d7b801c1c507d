"""Jobs that load, replace, compact and merge stored tables."""
