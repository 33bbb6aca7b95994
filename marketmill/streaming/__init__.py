"""Publish order lifecycle events and incrementally update tables with Structured Streaming."""
