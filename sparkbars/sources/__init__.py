"""Readers of landed tables, payload parsers and table sinks."""
