"""Structured Streaming jobs over the trip feed and the bronze trips table."""
