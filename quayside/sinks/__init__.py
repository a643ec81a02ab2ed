"""Writers for named tables, partitioned datasets and report files."""
