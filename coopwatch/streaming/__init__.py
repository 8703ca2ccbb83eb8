"""Streaming jobs that process readings as they arrive."""
