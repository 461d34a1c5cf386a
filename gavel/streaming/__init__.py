"""Structured Streaming jobs: the same operators run continuously over the topic."""
