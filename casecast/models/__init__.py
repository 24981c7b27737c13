"""Models that predict the remaining activities and remaining time of a running case."""
