"""Structured Streaming jobs over the crawl and detection topics."""
