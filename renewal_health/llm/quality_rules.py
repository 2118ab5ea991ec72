"""Quality rules whose limits follow the data of each language and source.

Per document, expressions count words, symbols, repeated lines and repeated passages.
Per language and source, mergeable quantile sketches of these measures give the limits;
documents are joined with the limits of their group and judged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_health.llm.common import SPACE, keep_rows, read_documents, staged, text_or_empty

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
_WORD = "[^\\x20\\x09-\\x0D]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """Words inside windows of `size` words that occur at least twice among `words`."""

    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(ranked, lambda s: F.filter(s, lambda x, i: (
            F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False)))))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
            lambda acc, at: F.struct(
                (at + size).alias("end"),
                (acc["total"] + at + size - F.greatest(at, acc["end"])).alias("total")),
            lambda acc: acc["total"])

    def of_hashes(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - (size - 1)),
                              lambda i: F.xxhash64(F.slice(hashes, i, size)))
        return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0))
                    .otherwise(covered(w)))

    return F.when(F.size(words) < size, F.lit(0)).otherwise(
        _let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes))


def measures(text: Column) -> Column:
    """Struct of the counts that the rules use; a null text counts as empty."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return _let(F.filter(F.split(text, f"{SPACE}+"), lambda w: w != ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        .alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words")))


# Measure, smallest tolerated distance from the middle half, and whether low values fail too.
RULES = (
    ("symbol_share", 0.02, False),
    ("repeated_line_share", 0.1, False),
    ("repeated_word_share", 0.3, False),
    ("word_length", 2.5, True),
)
SPREADS = 6.0
MIN_GROUP = 100


def _shares() -> dict[str, Column]:
    """The rules' measures as values that don't depend on a text's length; 0 without words."""
    per = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return {"symbol_share": per("n_symbols", "word_chars"),
            "repeated_line_share": per("n_dup_lines", "n_words"),
            "repeated_word_share": per("n_repeat_words", "n_words"),
            "word_length": per("word_chars", "n_words")}


def adaptive_limits(measured: DataFrame, group: list[str]) -> DataFrame:
    """Per group, <rule>_low and <rule>_high from quantile sketches.

    The limits lie SPREADS interquartile ranges outside the quartiles, or the rule's
    tolerated distance if that is more, so a group in which up to a quarter of the
    documents is bad keeps its good ones. Groups under MIN_GROUP documents take the merged
    sketches of all groups with the same first column.
    """
    names = [name for name, _, _ in RULES]
    sketches = measured.groupBy(*group).agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in names])
    wider = sketches.groupBy(F.col(group[0]).alias("_wide")).agg(
        *[F.kll_merge_agg_double(name).alias(f"{name}_wide") for name in names])
    both = sketches.join(wider, F.col(group[0]).eqNullSafe(F.col("_wide")))
    limits = []
    for name, least, two_sided in RULES:
        chosen = F.when(F.col("n") >= MIN_GROUP, F.col(name)).otherwise(F.col(f"{name}_wide"))
        low, high = (F.kll_sketch_get_quantile_double(chosen, F.lit(q)) for q in (0.25, 0.75))
        spread = F.greatest(SPREADS * (high - low), F.lit(least))
        limits += [(high + spread).alias(f"{name}_high"),
                   ((low - spread) if two_sided else F.lit(float("-inf"))).alias(f"{name}_low")]
    return both.select(*[F.col(c).alias(f"_{c}") for c in group], *limits)


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    group: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """One row per row of `docs`: id, the counts, base_failed, kept, failed_rules.

    Texts under MIN_WORDS words, or with more than MAX_REPEATED_PERCENT of their words in
    repeated windows, fail in any case; so do null and empty texts. The others are kept
    unless a measure lies outside the limits of their group; null group values form
    groups of their own. Repeated rows are judged alike, an empty table gives no rows.
    """
    columns = [F.col(c).alias(f"group_{i}") for i, c in enumerate(group)]
    keys = [f"group_{i}" for i in range(len(group))]
    measured = staged(
        docs.select(F.col(id_col).alias("id"), *columns,
                    measures(text_or_empty(text_col)).alias("m"))
        .select("id", *keys, "m.*").withColumns(_shares()), "rule-measures")
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    limits = adaptive_limits(measured.filter(~base_failed), keys)
    matches = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    outside = F.array_compact(F.array(*[
        F.when((F.col(name) > F.col(f"{name}_high")) | (F.col(name) < F.col(f"{name}_low")), name)
        for name, _, _ in RULES]))
    return (measured.join(limits, matches, "left")
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols",
                    "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
                    (~base_failed & (F.size(outside) == 0)).alias("kept"),
                    outside.alias("failed_rules")))


def drop_low_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     group: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The rows of `docs`, unchanged, that pass the rules."""
    judged = judge_documents(docs, id_col, text_col, group)
    return keep_rows(docs, judged.filter("kept"), id_col)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are fit for training by rules that follow their language and source."""
    return judge_documents(read_documents(spark, data_dir))
