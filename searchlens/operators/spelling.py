"""Misspellings that the dictionary does not rewrite yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.terms import WHITESPACE_RUN


def _less_one_character(word: Column) -> Column:
    """The word itself and every form of it with one character left out."""
    cut = F.transform(
        F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))
    )
    return F.array_distinct(F.array_append(cut, word))


def _neighbours_swapped(word: Column, fix: Column) -> Column:
    """Whether swapping two adjacent characters of ``word`` gives ``fix``."""

    def swapped(i: Column) -> Column:
        one = F.lit(1)
        return F.concat(
            F.substring(word, one, i - 1), F.substring(word, i + 1, one), F.substring(word, i, one),
            F.substring(word, i + 2, F.length(word)),
        )

    places = F.when(F.length(word) > 1, F.sequence(F.lit(1), F.length(word) - 1)).otherwise(F.array().cast("array<int>"))
    return F.exists(places, lambda i: swapped(i) == fix)


def misspelled_words(comparison: DataFrame) -> DataFrame:
    """Typed words that go unanswered more often than a commoner word one edit away.

    Words are lower-cased, without hyphens; those with a digit are product codes
    and left out. An edit inserts, deletes or replaces a character or swaps two
    neighbours. Two such words share a form with one character left out, so
    words meet on these forms instead of being compared with each other.
    """
    typed = F.split(F.translate(F.lower("raw_term"), "-", ""), WHITESPACE_RUN)
    unanswered = F.coalesce((F.col("n_baseline") == 0) & (F.col("n_candidate") == 0), F.lit(False))
    words = comparison.select(F.explode(F.array_distinct(typed)).alias("word"), unanswered.alias("unanswered"))
    words = words.where("word <> '' AND NOT word RLIKE '[0-9]'").groupBy("word").agg(
        F.count(F.lit(1)).alias("word_rows"), F.count_if("unanswered").alias("word_unanswered")
    )
    forms = words.withColumn("form", F.explode(_less_one_character(F.col("word"))))
    fixes = forms.select(
        "form", F.col("word").alias("fix"), F.col("word_rows").alias("fix_rows"),
        F.col("word_unanswered").alias("fix_unanswered"),
    )
    worse = "fix_rows > word_rows AND word_unanswered * fix_rows > fix_unanswered * word_rows"
    pairs = forms.join(fixes, "form").where(worse).drop("form").distinct()
    one_edit = (F.levenshtein("word", "fix") <= 1) | _neighbours_swapped(F.col("word"), F.col("fix"))
    return pairs.where(one_edit).select("word", "fix", "word_rows", "word_unanswered", "fix_rows", "fix_unanswered")
