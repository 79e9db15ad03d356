"""Sinks: versioned tables, retained publications and webhook delivery."""
