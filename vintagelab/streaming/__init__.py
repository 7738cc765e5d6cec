"""Structured Streaming jobs: touch winners, redelivery filter, live macro mart, live attribution."""
