"""Column expressions for strings, numbers, timestamps, paths and JSON documents."""
