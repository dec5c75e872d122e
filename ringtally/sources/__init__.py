"""Readers and writers for input tables, databases, text dumps, captured pages, stored tables and exports."""
