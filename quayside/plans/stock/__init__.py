"""Stock on hand, stock valuation and replenishment shipments."""
