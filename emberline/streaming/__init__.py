"""Event-time operators and Structured Streaming jobs."""
