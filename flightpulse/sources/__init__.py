"""Readers for landed tables, delta files and landed payloads."""
