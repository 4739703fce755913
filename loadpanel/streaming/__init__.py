"""Incremental and streaming maintenance of the hourly, event and forecast tables."""
