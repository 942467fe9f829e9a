"""Parsers for each instrument's wire and file formats, built on column expressions for batch and streaming jobs."""
