"""Structured Streaming jobs over arriving flights, landed lines and requests."""
