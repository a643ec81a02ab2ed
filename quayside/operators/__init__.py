"""Generic DataFrame operators with no business logic: joins, grouping, reshaping and graphs."""
