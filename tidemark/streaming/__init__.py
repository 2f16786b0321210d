"""Structured Streaming jobs that keep the bars and daily sentiment tables current."""
