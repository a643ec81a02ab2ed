"""Readers for the source tables, their shards, manually maintained sheets, databases and the dataset registry."""
