"""Reusable DataFrame transformations that turn raw events into training examples."""
