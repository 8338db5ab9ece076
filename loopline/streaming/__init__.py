"""Structured Streaming jobs over arriving loads."""
