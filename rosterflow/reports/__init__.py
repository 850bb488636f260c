"""Read-only reports on the API, the topic and the landed profiles."""
