"""Term normalisation written as SQL text, for the plain-SQL statements of
the jobs (see ``searchlens.functions.terms`` for the Spark version)."""

from __future__ import annotations

# The whitespace class of ``searchlens.functions.terms.WHITESPACE_RUN``.
WS_SQL = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"


def norm_sql(column: str, drop_hyphens: bool) -> str:
    """Canonical form of ``column``. DuckDB upper-cases the sharp s to a
    capital sharp s, where full Unicode rules give SS, hence the replace."""
    upper = f"upper(replace(replace({column}, '0', 'O'), 'ß', 'ss'))"
    collapsed = f"regexp_replace({upper}, '{WS_SQL}', ' ', 'g')"
    if drop_hyphens:
        collapsed = f"replace({collapsed}, '-', '')"
    return f"trim({collapsed}, ' ')"


SAME_SQL = f"coalesce({norm_sql('dict_term', False)} = {norm_sql('raw_term', True)}, false)"
