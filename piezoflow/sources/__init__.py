"""Declared schemas and readers for the inspection, message and photo tables."""
