"""Readers and writers for input tables, raw CSV and JSON files, stored tables and the model store."""
