"""How far the sources of each language differ in the words they use.

Sources are rows and terms are columns of a sparse matrix of smoothed frequencies. The
distance of all pairs of rows is a sparse matrix product, taken row by row: every term of a
source scatters through the list of sources that have it into one number per other source.
No pair of sources is written down per term.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from renewal_health.llm.common import read_documents, staged

MIN_DOCUMENTS = 30
TOP_TERMS = 50
# Frequencies are whole numbers out of this many, with PRIOR more occurrences of each term.
SCALE = 1_000_000_000
PRIOR = 5
# About this many (term, source) entries are compared by one task.
ENTRIES_PER_TASK = 1_000_000

# In UTF-8, letters of ASCII and all other characters.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_HELD_TERMS = 500_000


def term_counts(docs: DataFrame, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """(lang, source, term): occurrences and documents; one row without a term per group."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                        ("occurrences", pa.int64()), ("documents", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: defaultdict = defaultdict(Counter)
        found: defaultdict = defaultdict(Counter)
        held = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for group, documents in found.items():
                occurrences = total[group]
                terms = pa.array([None, *documents], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([
                    *(pa.array([name], pa.string()).take(pa.array(np.zeros(len(terms), np.int64)))
                      for name in group), terms,
                    pa.array([0, *map(occurrences.__getitem__, documents)], pa.int64()),
                    pa.array([0, *documents.values()], pa.int64())], schema=schema)

        for batch in batches:
            for *group, text in zip(*(c.to_pylist() for c in batch.columns)):
                terms, documents = _TERM.findall(text.encode().lower()), found[tuple(group)]
                held -= len(documents)
                total[tuple(group)].update(terms)
                documents.update(set(terms))
                held += len(documents)
                if held > _HELD_TERMS:
                    yield from rows()
                    total.clear()
                    found.clear()
                    held = 0
        yield from rows()

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit(""))
                          for c in (lang_col, source_col, text_col)])
    partial = texts.mapInArrow(count, "lang string, source string, term string, "
                                      "occurrences bigint, documents bigint")
    return partial.groupBy("lang", "source", "term").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))


def frequency(occurrences: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (occurrences + PRIOR) / (total + PRIOR * terms)), in whole numbers."""
    wide = lambda c, digits: c.cast(f"decimal({digits},0)")
    return F.lit(1) + F.call_function(
        "div", wide((occurrences + PRIOR) * F.lit(SCALE).cast("decimal(10,0)"), 38),
        wide(total + PRIOR * terms, 20))


def _distances(entries: pa.Table) -> pa.Table:
    """Parts of the distances between all sources of a language, over one block of terms.

    A distance is the sum of |p - q| over the terms. A source without a term has its zero
    frequency there. So the row of a source starts with what it would be if the two had no
    terms in common, and each common term corrects it. Of a pair's own-terms parts, `row`
    holds those of the first source and `mirrored` those that belong to the other's row.
    All numbers are whole and below 2**53, so sums of doubles are exact.
    """
    source = np.asarray(entries["place"])
    p = np.asarray(entries["p"]).astype(np.float64)
    term = np.asarray(entries["term"].combine_chunks().dictionary_encode().indices.fill_null(-1))
    roster = np.flatnonzero(term < 0)
    zero = np.zeros(len(roster))
    zero[source[roster]] = p[roster]
    has = np.flatnonzero(term >= 0)
    has = has[np.argsort(term[has], kind="stable")]
    owner, p, term = source[has], p[has], term[has]
    n_terms = len(np.unique(term))
    term = np.unique(term, return_inverse=True)[1]
    first = np.searchsorted(term, np.arange(n_terms + 1))
    by_source = np.argsort(owner, kind="stable")
    begins = np.searchsorted(owner[by_source], np.arange(len(zero) + 1))
    rows, mirrored = [], []
    for a in range(len(zero)):
        mine = by_source[begins[a]:begins[a + 1]]
        rank = np.sort(p[mine])
        sums = np.append(0, np.cumsum(rank))
        below = np.searchsorted(rank, zero)
        apart = np.abs(zero[a] - zero)
        own = (sums[-1] - 2 * sums[below] + zero * (2 * below - len(mine))) - len(mine) * apart
        row = n_terms * apart + own
        begin, size = first[term[mine]], np.diff(first)[term[mine]]
        entry = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        mine_p, peer = np.repeat(p[mine], size), owner[entry]
        row += np.bincount(peer, np.abs(mine_p - p[entry]) - np.abs(mine_p - zero[peer])
                           - np.abs(zero[a] - p[entry]) + apart[peer], len(zero))
        rows.append(row.astype(np.int64))
        mirrored.append(own.astype(np.int64))
    lang = entries["lang"].combine_chunks()[:1].take(pa.array(np.zeros(len(zero), np.int64)))
    return pa.table({"lang": lang, "place": pa.array(np.arange(len(zero)), pa.int32()),
                     "row": pa.array(rows, pa.list_(pa.int64())),
                     "mirrored": pa.array(mirrored, pa.list_(pa.int64()))})


def source_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the distance of each source to each other one.

    `kept` has the frequency p of each (lang, source, term). `groups` has each source with
    its place among the sources of its language, its zero frequency, and the number of
    blocks that the language's terms are dealt into.
    """
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int")
    entries = kept.join(groups.select("lang", "source", "place", "blocks"), ["lang", "source"]).select(
        "lang", block.alias("block"), "place", "term", "p")
    # Every block knows all sources, also those without any of its terms.
    rosters = groups.select(
        "lang", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))).alias("block"),
        "place", F.lit(None).cast("string").alias("term"), F.col("zero").alias("p"))
    parts = entries.unionByName(rosters).groupBy("lang", "block").applyInArrow(
        _distances, "lang string, place int, row array<bigint>, mirrored array<bigint>")
    row = parts.select("lang", "place", F.posexplode("row").alias("peer", "value"))
    back = parts.select("lang", F.col("place").alias("peer"),
                        F.posexplode("mirrored").alias("place", "value"))
    sums = row.unionByName(back).filter("place != peer").groupBy("lang", "place", "peer").agg(
        F.sum("value").alias("value"))
    names = groups.select("lang", "place", "source")
    return sums.join(names, ["lang", "place"]).join(
        names.select("lang", F.col("place").alias("peer"), F.col("source").alias("item")),
        ["lang", "peer"]).select("lang", "source", "item", "value")


def divergence_audit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     source_col: str = "source", min_documents: int = MIN_DOCUMENTS,
                     top_terms: int = TOP_TERMS) -> DataFrame:
    """Per source of a language: its distance to each other source, and its typical terms.

    Rows are (lang, source, part, item, value, rank). Part 'pair' has each other source of
    the language and the sum of the differences in frequency over all terms that occur in
    `min_documents` documents of the language. Part 'term' has up to `top_terms` terms that
    are more frequent in the source than in its whole language, by how much. Terms are runs
    of letters and non-ASCII characters, with A-Z in lower case. Null texts, languages and
    sources count as empty ones, repeated rows count each time, and a language without such
    terms has distances of 0. An empty table gives no rows.
    """
    counts = staged(term_counts(docs, text_col, lang_col, source_col), "term-counts")
    terms = staged(counts.filter("term is not null").groupBy("lang", "term").agg(
        F.sum("occurrences").alias("in_lang"), F.sum("documents").alias("documents"),
        F.count("*").alias("sources")).filter(F.col("documents") >= min_documents), "kept-terms")
    langs = terms.groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"),
        F.ceil(F.sum("sources") / ENTRIES_PER_TASK).alias("blocks"))
    found = staged(counts.join(terms, ["lang", "term"]).select(
        "lang", "source", "term", "occurrences", "in_lang"), "kept-counts")
    totals = found.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    number = lambda name, other: F.coalesce(F.col(name), F.lit(other)).alias(name)
    groups = counts.filter("term is null").select("lang", "source").join(
        totals, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", place.alias("place"), number("terms", 0), number("total", 0),
        number("lang_total", 0), number("blocks", 1))
    groups = staged(groups.withColumn("zero", F.when(F.col("terms") == 0, 0).otherwise(
        frequency(F.lit(0), F.col("total"), F.col("terms")))), "sources")
    weighed = found.join(groups, ["lang", "source"]).select(
        "lang", "source", "term",
        frequency(F.col("occurrences"), F.col("total"), F.col("terms")).alias("p"),
        frequency(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q"))
    pairs = source_distances(weighed.drop("q"), groups)
    typical = weighed.filter("p > q").select(
        "lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(
        F.desc("value"), "item")).alias("rank")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item",
                                            "value", rank)
    return ranked(pairs, "pair").unionByName(
        ranked(typical, "term").filter(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sources write differently from the rest of their language, and in which words."""
    return divergence_audit(read_documents(spark, data_dir))
