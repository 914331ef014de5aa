"""Readers for landed tables and parsers for raw telemetry formats."""
