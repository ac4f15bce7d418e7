"""Outcome tree of compared searches.

Input: a comparison table, one row per replayed search with the baseline's and
the candidate's result counts (``dict_term, raw_term, search_date, n_baseline,
n_candidate``). A search is answered *as typed* when the dictionary left its
query unchanged and the baseline found results, *by the dictionary* when the
query was rewritten and the baseline found results, *only by the candidate*
when the baseline found nothing and the candidate found something, or *not at
all*.

Every node counts its own predicate. A null or negative count is neither
``> 0`` nor ``= 0``, so such rows fall out of the tree and children can sum
to less than their parent. Shares are cut to one decimal and always taken of
the grand total (or of the day's total in ``daily_funnel``).

All counts are computed in one aggregate per call: each partition
pre-aggregates, so the shuffle carries one small row per partition (per day
for ``daily_funnel``) whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.terms import (
    normalize_dict_term,
    normalize_raw_term,
    same_term,
    truncated_pct,
)

COMPARISON_COLUMNS = ["dict_term", "raw_term", "search_date", "n_baseline", "n_candidate"]

# Nodes of the outcome tree: name, parent, depth.
FUNNEL_NODES = [
    ("total", None, 0),
    ("exact_hit", "total", 1),
    ("exact_miss", "total", 1),
    ("dict_hit", "exact_miss", 2),
    ("dict_miss", "exact_miss", 2),
    ("candidate_hit", "dict_miss", 3),
    ("candidate_miss", "dict_miss", 3),
]

OUTCOMES = ["exact", "dictionary", "candidate", "unresolved", "unclassified"]


def _same() -> Column:
    return same_term(F.col("dict_term"), F.col("raw_term"))


def node_predicates() -> dict[str, Column]:
    """Flattened predicate of each tree node over a comparison row."""
    same = _same()
    nb, nc = F.col("n_baseline"), F.col("n_candidate")
    return {
        "total": F.lit(True),
        "exact_hit": same & (nb > 0),
        "exact_miss": ~same | (nb == 0),
        "dict_hit": ~same & (nb > 0),
        "dict_miss": nb == 0,
        "candidate_hit": (nb == 0) & (nc > 0),
        "candidate_miss": (nb == 0) & (nc == 0),
    }


def outcome() -> Column:
    """Funnel outcome of a comparison row."""
    same = _same()
    nb, nc = F.col("n_baseline"), F.col("n_candidate")
    return (
        F.when(same & (nb > 0), "exact")
        .when(~same & (nb > 0), "dictionary")
        .when((nb == 0) & (nc > 0), "candidate")
        .when((nb == 0) & (nc == 0), "unresolved")
        .otherwise("unclassified")
    )


def normalize_terms(comparison: DataFrame) -> DataFrame:
    """Both terms of every compared search in canonical form, and whether the
    dictionary left the query unchanged."""
    return comparison.select(
        "dict_term",
        "raw_term",
        "search_date",
        normalize_dict_term(F.col("dict_term")).alias("norm_dict"),
        normalize_raw_term(F.col("raw_term")).alias("norm_raw"),
        _same().alias("same"),
    )


def search_outcomes(comparison: DataFrame) -> DataFrame:
    """Each compared search with its funnel outcome."""
    return comparison.select(*COMPARISON_COLUMNS, outcome().alias("outcome"))


def _node_filter(comparison: DataFrame, node: str) -> DataFrame:
    return comparison.select(*COMPARISON_COLUMNS).where(node_predicates()[node])


def exact_hits(comparison: DataFrame) -> DataFrame:
    """Searches the baseline answered as typed."""
    return _node_filter(comparison, "exact_hit")


def exact_misses(comparison: DataFrame) -> DataFrame:
    """Searches rewritten by the dictionary or not answered by the baseline."""
    return _node_filter(comparison, "exact_miss")


def dict_hits(comparison: DataFrame) -> DataFrame:
    """Searches the baseline answered only after the dictionary rewrite."""
    return _node_filter(comparison, "dict_hit")


def dict_misses(comparison: DataFrame) -> DataFrame:
    """Searches the baseline answered with nothing."""
    return _node_filter(comparison, "dict_miss")


def candidate_only_hits(comparison: DataFrame) -> DataFrame:
    """Searches that only the candidate answered."""
    return _node_filter(comparison, "candidate_hit")


def unresolved_searches(comparison: DataFrame) -> DataFrame:
    """Searches neither engine answered."""
    return _node_filter(comparison, "candidate_miss")


def zero_result_searches(comparison: DataFrame) -> DataFrame:
    """Searches with no result in one engine, one row per such engine.

    A row with both counts zero appears twice. One pass over the input: each
    row emits the engines that found nothing.
    """
    engines = F.array(
        F.when(F.col("n_baseline") == 0, F.lit("baseline")),
        F.when(F.col("n_candidate") == 0, F.lit("candidate")),
    )
    return comparison.select(
        *COMPARISON_COLUMNS, F.explode(F.filter(engines, lambda e: e.isNotNull())).alias("engine")
    )


def _node_counts() -> list[Column]:
    return [F.count_if(pred).alias(f"n_{node}") for node, pred in node_predicates().items()]


def _tree_rows(total: Column) -> Column:
    """Array of the seven node rows built from the ``n_<node>`` columns."""
    return F.array(
        *[
            F.struct(
                F.lit(node).alias("node"),
                F.lit(parent).cast("string").alias("parent"),
                F.lit(depth).alias("depth"),
                F.col(f"n_{node}").alias("n"),
                truncated_pct(F.col(f"n_{node}"), total).alias("pct"),
            )
            for node, parent, depth in FUNNEL_NODES
        ]
    )


def funnel_counts(comparison: DataFrame) -> DataFrame:
    """Count and share of all compared searches at each node of the tree.

    Empty input gives the seven rows with ``n = 0`` and null shares.
    """
    counts = comparison.agg(*_node_counts())
    return counts.select(F.inline(_tree_rows(F.col("n_total")))).select(
        "node", "parent", F.col("depth").cast("int"), F.col("n").cast("bigint"), "pct"
    )


def daily_funnel(comparison: DataFrame) -> DataFrame:
    """The tree per search day, each share taken of that day's searches."""
    counts = comparison.groupBy("search_date").agg(*_node_counts())
    return counts.select("search_date", F.inline(_tree_rows(F.col("n_total")))).select(
        "search_date", "node", F.col("n").cast("bigint"), "pct"
    )


def _engine_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("n_baseline") > 0).alias("n_baseline_found"),
        F.count_if(F.col("n_baseline") == 0).alias("n_baseline_zero"),
        F.count_if(F.col("n_candidate") > 0).alias("n_candidate_found"),
        F.count_if(F.col("n_candidate") == 0).alias("n_candidate_zero"),
    ]


def engine_coverage(comparison: DataFrame) -> DataFrame:
    """Per engine: searches with results, with none, and the zero-result share
    of all searches."""
    counts = comparison.agg(*_engine_counts())
    rows = F.array(
        *[
            F.struct(
                F.lit(engine).alias("engine"),
                F.col(f"n_{engine}_found").cast("bigint").alias("n_found"),
                F.col(f"n_{engine}_zero").cast("bigint").alias("n_zero"),
                truncated_pct(F.col(f"n_{engine}_zero"), F.col("n_total")).alias("zero_pct"),
            )
            for engine in ("baseline", "candidate")
        ]
    )
    return counts.select(F.inline(rows))


def zero_result_delta(comparison: DataFrame) -> DataFrame:
    """Baseline zero-result searches minus the candidate's; positive favours
    the candidate."""
    counts = comparison.agg(*_engine_counts())
    return counts.select(
        F.col("n_baseline_zero").cast("bigint").alias("n_baseline_zero"),
        F.col("n_candidate_zero").cast("bigint").alias("n_candidate_zero"),
        (F.col("n_baseline_zero") - F.col("n_candidate_zero")).cast("bigint").alias("delta"),
    )


def funnel_report(comparison: DataFrame) -> DataFrame:
    """The whole funnel, both engines' coverage and the zero-result delta as
    one table of ``section, metric, n, pct``, from a single aggregate."""
    # The node counts already include the total, so skip it here.
    counts = comparison.agg(*_node_counts(), *_engine_counts()[1:])
    total = F.col("n_total")

    def row(section: str, metric: str, n: Column, with_pct: bool) -> Column:
        pct = truncated_pct(n, total) if with_pct else F.lit(None).cast("double")
        return F.struct(
            F.lit(section).alias("section"),
            F.lit(metric).alias("metric"),
            n.cast("bigint").alias("n"),
            pct.alias("pct"),
        )

    rows = [row("funnel", node, F.col(f"n_{node}"), True) for node, _, _ in FUNNEL_NODES]
    for engine in ("baseline", "candidate"):
        rows.append(row("coverage", f"{engine}_found", F.col(f"n_{engine}_found"), False))
        rows.append(row("coverage", f"{engine}_zero", F.col(f"n_{engine}_zero"), True))
    rows.append(
        row(
            "delta",
            "zero_result_delta",
            F.col("n_baseline_zero") - F.col("n_candidate_zero"),
            False,
        )
    )
    return counts.select(F.inline(F.array(*rows)))


def traffic_weighted_outcomes(comparison: DataFrame, term_day_traffic: DataFrame) -> DataFrame:
    """Outcomes weighted by how often each term was searched that day.

    ``term_day_traffic`` holds ``raw_term, search_date, n_searches``, one row
    per term and day. Comparison rows are first reduced to one row per term,
    day and outcome, so the join sees one row per key on both sides and a hot
    term cannot skew it. Always five rows, one per outcome.
    """
    labelled = comparison.select("raw_term", "search_date", outcome().alias("outcome"))
    per_key = labelled.groupBy("raw_term", "search_date", "outcome").agg(F.count(F.lit(1)).alias("rows"))
    weighted = per_key.join(term_day_traffic, ["raw_term", "search_date"], "left").select(
        "outcome", "rows", (F.col("rows") * F.coalesce(F.col("n_searches"), F.lit(0))).alias("weight")
    )
    sums = weighted.agg(
        *[F.sum(F.when(F.col("outcome") == o, F.col("rows"))).alias(f"rows_{o}") for o in OUTCOMES],
        *[F.sum(F.when(F.col("outcome") == o, F.col("weight"))).alias(f"w_{o}") for o in OUTCOMES],
        F.sum("weight").alias("w_total"),
    )
    total = F.coalesce(F.col("w_total"), F.lit(0))
    rows = F.array(
        *[
            F.struct(
                F.lit(o).alias("outcome"),
                F.coalesce(F.col(f"rows_{o}"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.coalesce(F.col(f"w_{o}"), F.lit(0)).cast("bigint").alias("n_searches"),
                truncated_pct(F.coalesce(F.col(f"w_{o}"), F.lit(0)), total).alias("pct_searches"),
            )
            for o in OUTCOMES
        ]
    )
    return sums.select(F.inline(rows))


def rewrite_effect(comparison: DataFrame) -> DataFrame:
    """Per dictionary rewrite seen in compared searches (the normalised
    rewrite differs from the normalised typed query), how many searches it
    served and how many of them each engine answered.

    Ranks rewrites by the results they bring: a rewrite whose searches the
    baseline rarely answers is a candidate for removal.
    """
    rewritten = comparison.where(F.col("dict_term").isNotNull() & F.col("raw_term").isNotNull() & ~_same())
    return rewritten.groupBy("dict_term", "raw_term").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_searches"),
        F.count_if(F.col("n_baseline") > 0).cast("bigint").alias("n_baseline_found"),
        F.count_if(F.col("n_candidate") > 0).cast("bigint").alias("n_candidate_found"),
        F.count_if((F.col("n_baseline") == 0) & (F.col("n_candidate") > 0)).cast("bigint").alias("n_candidate_only"),
    )
