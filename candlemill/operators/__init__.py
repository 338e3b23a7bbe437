"""DataFrame transformations: staging, indicators, load rules and data quality tests."""
