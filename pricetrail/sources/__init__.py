"""Data sources and sinks: feeds, result pages, databases and the store."""
