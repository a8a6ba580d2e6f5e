"""Structured Streaming jobs: keyed state, restartable sinks, run helpers."""
