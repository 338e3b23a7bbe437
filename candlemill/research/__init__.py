"""Analyses of staged bars: price history, risk, signals, cross-sections and similarity."""
