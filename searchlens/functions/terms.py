"""Column functions for search terms, labels and shares.

All of them build JVM expressions, so they run inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One run of whitespace as Python's ``\s`` sees it in a ``str`` pattern: the 29
# code points below. Spark's default ``\s`` would miss the Unicode spaces.
WHITESPACE_RUN = (
    r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
    r"\x{202f}\x{205f}\x{3000}]+"
)


def _collapse_upper(term: Column) -> Column:
    # Digit 0 becomes letter O before upper-casing; then every whitespace run
    # becomes a single space.
    return F.regexp_replace(F.upper(F.translate(term, "0", "O")), WHITESPACE_RUN, " ")


def normalize_raw_term(term: Column) -> Column:
    """Typed query in canonical form: 0 to O, upper case, one space per
    whitespace run, hyphens deleted (after the collapse), spaces trimmed."""
    return F.trim(F.translate(_collapse_upper(term), "-", ""))


def normalize_dict_term(term: Column) -> Column:
    """Rewritten query in canonical form: as the raw form, but hyphens stay."""
    return F.trim(_collapse_upper(term))


def same_term(dict_term: Column, raw_term: Column) -> Column:
    """True when the dictionary left the query unchanged after normalising.

    A null on either side is never the same, not even as another null.
    """
    return F.coalesce(normalize_dict_term(dict_term) == normalize_raw_term(raw_term), F.lit(False))


def dict_term_fallback(dict_term: Column, raw_term: Column) -> Column:
    """The rewrite, or the typed query when the rewrite is null or empty.

    A rewrite of only spaces is kept as it is.
    """
    return F.coalesce(F.nullif(dict_term, F.lit("")), raw_term)


def product_label(product_name: Column, model_name: Column, legacy: bool = False) -> Column:
    """Product name, one space, model name; a null part is left out, and the
    label is null only when both parts are.

    ``legacy`` reproduces labels made by stringifying both parts: ``nan nan``
    when both are missing and the word ``None`` for a single missing part.
    """
    both_missing = product_name.isNull() & model_name.isNull()
    if legacy:
        none = F.lit("None")
        return F.when(both_missing, F.lit("nan nan")).otherwise(
            F.concat(F.coalesce(product_name, none), F.lit(" "), F.coalesce(model_name, none))
        )
    return F.when(both_missing, F.lit(None).cast("string")).otherwise(F.concat_ws(" ", product_name, model_name))


def truncated_pct(n: Column, total: Column) -> Column:
    """Share of ``total`` in percent, cut (not rounded) to one decimal.

    Two of three gives 66.6. A zero or null total gives null.
    """
    return F.when(total > 0, F.floor((n * 1000) / total) / 10).cast("double")


def search_date(ts: Column) -> Column:
    """Day of a zone-less log time."""
    return F.to_date(ts)
