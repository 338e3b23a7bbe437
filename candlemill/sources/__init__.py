"""Readers and parsers that convert source data into typed bars."""
