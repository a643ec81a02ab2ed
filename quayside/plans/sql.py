"""DuckDB SQL fragments shared by the packages' ``sql`` modules."""


def parse_number_sql(expr: str) -> str:
    """Build a SQL expression that parses a string as a finite double, or returns null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
        f" AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"
    )


def label(map_name: str, code: str) -> str:
    """Build a scalar subquery that looks up the label for ``code`` in the given code map."""
    return f"(SELECT entry.label FROM code_maps entry WHERE entry.map_name = '{map_name}' AND entry.code = {code})"


def within(column: str, start: str, end: str) -> str:
    """Build a predicate that checks whether a date or timestamp is in the half-open range ``[start, end)``."""
    return f"({column} >= DATE '{start}' AND {column} < DATE '{end}')"
