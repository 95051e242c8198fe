"""Structured Streaming jobs for sales deliveries."""
