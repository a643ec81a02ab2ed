"""Marketplace listings: sales, traffic, clearance periods and ASINs."""
