"""Models trained on the landed profiles."""
