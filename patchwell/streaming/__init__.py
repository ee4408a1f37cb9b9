"""Structured Streaming jobs: correction lines and form entries processed as they arrive."""
