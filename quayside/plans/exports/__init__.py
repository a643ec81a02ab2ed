"""Data extracts for analysts and the date windows they cover."""
