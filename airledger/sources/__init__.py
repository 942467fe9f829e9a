"""Readers for landing tables and raw instrument files."""
