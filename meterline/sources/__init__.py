"""Readers for stored tables and raw intake, JSON payload parsing and sinks."""
