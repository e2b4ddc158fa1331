"""Structured Streaming jobs that incrementally update catalog tables as files arrive."""
