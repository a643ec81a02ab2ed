"""Sales reports and models over the order lines of all business units."""
