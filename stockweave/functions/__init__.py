"""Reusable Column expressions: metrics, parsers, masks and keys."""
