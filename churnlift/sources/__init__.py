"""Declared schemas, table readers and writers for the member tables."""
