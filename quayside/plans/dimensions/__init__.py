"""Warehouse, seller account and product dimension tables shared by all other jobs."""
