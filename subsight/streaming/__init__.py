"""Structured Streaming jobs over the usage feed and the stored generator replies."""
