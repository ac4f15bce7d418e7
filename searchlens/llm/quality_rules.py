"""Quality rules as one projection compiled from a table of thresholds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x09-\x0D\x20]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The most frequent function words of each supported language.
STOP_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "with", "be", "by", "at"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "a"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una"],
}


@dataclass(frozen=True)
class Rule:
    """A measure (SQL over the counts) and its range; an undefined measure passes."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None

    def passes(self) -> Column:
        value, bounds = F.expr(self.measure), F.lit(True)
        if self.least is not None:
            bounds = bounds & (value >= self.least)
        if self.most is not None:
            bounds = bounds & (value <= self.most)
        return F.coalesce(bounds, F.lit(True))


RULES = [
    Rule("word_length", "word_chars / nullif(n_words, 0)", 2, 20),
    Rule("symbols", "n_symbols / nullif(n_words, 0)", most=0.1),
    Rule("stop_words", "n_stop_words / nullif(n_words, 0)", least=0.02),
    Rule("repeated_lines", "n_dup_lines / nullif(n_lines, 0)", most=0.5),
    Rule("short_lines", "n_words / nullif(n_lines, 0)", least=3),
]


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside three-word windows found twice or more.

    Windows are sorted by hash, so equal ones are neighbours; the places of those
    are sorted again, and each adds the words that the one before has not covered.
    """
    window = "struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS hash, i AS place)"
    docs = docs.withColumn(
        "windows",
        F.expr(f"if(size(words) < 3, array(), sort_array(transform(sequence(0, size(words) - 3), i -> {window})))"),
    )
    docs = docs.withColumn(
        "windows",
        F.expr("filter(windows, (w, k) -> w.hash <=> get(windows, k - 1).hash OR w.hash <=> get(windows, k + 1).hash)"),
    )
    return docs.withColumn(
        "n_repeat_words",
        F.expr(
            "aggregate(sort_array(windows.place), struct(0L AS n, -3 AS last), "
            "(seen, i) -> struct(seen.n + least(3, i - seen.last) AS n, i AS last), seen -> seen.n)"
        ),
    )


def quality_rules(docs: DataFrame, rules: list[Rule] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Counts of every text, the base verdict, and whether all rules keep it.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored.
    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``,
    ``n_stop_words``, ``n_lines`` and ``failed_rules``, one row per input row.

    With ``keep``, the result is these columns of the rows that pass all rules, found
    without a join.

    A null text counts as an empty one; both fail the base rules. A null or
    unknown ``lang`` has no stop words to look for, and that rule then passes.
    Repeated rows are each judged; an empty table gives an empty result.
    """
    rules = RULES if rules is None else rules
    held = F.struct(*[F.col(f"`{c}`") for c in keep or ["doc_id"]]).alias("row")
    counted = docs.select(held, "doc_id", "lang", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counted = counted.withColumn("words", F.array_remove(F.split("text", SPACE), "")).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x09-\x0D\x20]"))
    )
    stops = F.lit(None).cast("long")
    for lang, listed in STOP_WORDS.items():
        found = F.expr(f"size(filter(words, w -> lower(w) IN ({', '.join(map(repr, listed))})))")
        stops = F.when(F.col("lang") == lang, found.cast("long")).otherwise(stops)
    counted = _repeated_words(counted).select(
        "row",
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        stops.alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
    )
    # A filter on the verdict can't cross a generator; moved below the counts, it
    # would compute them anew for every use.
    counted = counted.select(F.inline(F.array(F.struct(*counted.columns))))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    failed = F.array_compact(F.array(*[F.when(~rule.passes(), F.lit(rule.name)) for rule in rules]))
    judged = (
        counted.withColumn("base_failed", base_failed)
        .withColumn("failed_rules", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )
    if keep is not None:
        return judged.where("kept").select("row.*")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_lines", "failed_rules",
    )
