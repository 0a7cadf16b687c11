"""Readers and writers for the lab, tracking, registry and serving tables."""
