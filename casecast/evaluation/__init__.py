"""Evaluate predictions against actual case outcomes."""
