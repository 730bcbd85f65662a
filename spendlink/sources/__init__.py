"""Readers for source tables and CSV exports, and writers for results."""
