"""Structured Streaming jobs that incrementally update translations, reports and dictionaries."""
