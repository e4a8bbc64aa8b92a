"""Warehouse sinks, data-quality checks, history keeping and incremental loads."""
