"""Readers and writers for event logs, CSV files, scoring requests and result tables."""
