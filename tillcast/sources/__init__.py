"""Readers and writers for log trees, line tables, ledgers and forecasts."""
