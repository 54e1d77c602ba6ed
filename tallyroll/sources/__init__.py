"""Data sources and sinks: feeds, logs, raw files, exports and stored tables."""
