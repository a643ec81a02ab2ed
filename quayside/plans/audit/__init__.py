"""Audit jobs that check a sheet of SKUs and sites before goods are stocked overseas."""
