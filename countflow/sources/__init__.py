"""Declared schemas, readers for raw inputs and writers for published tables."""
