"""Structured Streaming jobs over landed sale deliveries."""
