"""Data quality reports for fetched, landed and stored data."""
