"""Declared schemas, file reads, and catalog tables and views."""
