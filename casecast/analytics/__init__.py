"""Descriptive event log analytics: data quality, attribute profiling, process mining and SLAs."""
