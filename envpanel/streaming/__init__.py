"""Structured Streaming jobs that keep landed tables current as files arrive."""
