"""Expressions on prices, dates, windows and JSON text. All of them run in the JVM."""
