"""Structured Streaming jobs: landing, sessionizing and reconciling message streams."""
