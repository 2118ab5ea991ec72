"""Passages that an earlier document has, too, found by relative Lempel-Ziv parsing.

Every run of WINDOW words is a window. Its anchor is the least hash of the SEED-word
sequences inside it, so equal windows have equal anchors, and neighbouring windows mostly
share theirs: a document falls into segments of windows with one anchor. Documents need to
be parsed only against the reference block in which the segments with their anchors lie.

1. Segments with equal words are counted together; all but the first document that has one
   repeat it whole.
2. Where an anchor occurs among different words, the windows of the first holders go to the
   anchor's reference block. It indexes the first place of every window. Each text is parsed
   greedily: a factor starts where the index has an earlier document and grows for as long as
   the words there stay the same. The windows that reach over its end are then looked up, and
   the next factor starts at the first of them that an earlier document has.

A row is known by its id and a hash of its text, so that texts may share an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_health.llm.common import partitions, read_documents, staged
from renewal_health.llm.text_arrays import U64, Ranges, few_rows, words_of

WINDOW = 50
SEED = 10
SEGMENTS_PER_PART = 20_000
_NO_ID = -(1 << 63)
_FLUSH = 500_000


def _least_ahead(values: np.ndarray, span: int) -> np.ndarray:
    """The least of each `span` consecutive values."""
    least, width = values, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = span - width
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def _segments(rows: DataFrame) -> DataFrame:
    """anchor, words (hash of the segment's words), id, text_hash, start, windows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            ids, text_hashes = batch["id"].to_numpy(), batch["text_hash"].to_numpy()
            for part in words_of(batch["text"]):
                ranges = Ranges(part.hashes)
                seeds = ranges.windows(SEED)
                if len(part.hashes) < WINDOW:
                    continue
                anchors = _least_ahead(seeds, WINDOW - SEED + 1)
                owner = np.searchsorted(part.first, np.arange(len(anchors)), "right") - 1
                whole = np.arange(len(anchors)) + WINDOW <= part.first[owner + 1]
                new = np.ones(len(anchors), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
                start = np.flatnonzero(new & whole)
                # A segment ends where the next begins, or with the document's last window.
                limit = np.append(np.flatnonzero(new), len(anchors))
                stop = np.minimum(limit[np.searchsorted(limit, start, "right")],
                                  part.first[owner[start] + 1] - WINDOW + 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchors[start].view(np.int64)),
                    pa.array(ranges.of(start, stop + WINDOW - 1).view(np.int64)),
                    pa.array(ids[part.texts.start + owner[start]]),
                    pa.array(text_hashes[part.texts.start + owner[start]]),
                    pa.array((start - part.first[owner[start]]).astype(np.int32)),
                    pa.array((stop - start).astype(np.int32))],
                    ["anchor", "words", "id", "text_hash", "start", "windows"])

    return staged(rows.mapInArrow(
        scan, "anchor long, words long, id long, text_hash long, start int, windows int"),
        "segments")


def _block_windows(rows: DataFrame, wanted: DataFrame, buckets: int) -> DataFrame:
    """The windows of the wanted segments, by reference block: arrays of hashes, ids,
    text hashes and positions."""

    def routed(parts: list[np.ndarray], blocks: list[np.ndarray]) -> pa.RecordBatch:
        block, windows = np.concatenate(blocks), np.concatenate(parts)
        order = np.argsort(block, kind="stable")
        found, first = np.unique(block[order], return_index=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()),
             pa.array([x.T.tobytes() for x in np.split(windows[order], first[1:])], pa.binary())],
            ["block", "windows"])

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, blocks, waiting = [], [], 0
        for batch in few_rows(batches):
            ids, text_hashes = batch["id"].to_numpy(), batch["text_hash"].to_numpy()
            lists = batch["segments"]
            ends = lists.offsets.to_numpy()
            fields = lists.values
            anchor, start, count, parts = (fields.field(n).to_numpy() for n in (
                "anchor", "start", "windows", "parts"))
            for part in words_of(batch["text"]):
                hashes = Ranges(part.hashes).windows(WINDOW)
                for i, row in enumerate(part.texts):
                    own = slice(ends[row], ends[row + 1])
                    size = count[own]
                    at = np.arange(size.sum()) + np.repeat(start[own] - np.cumsum(size) + size, size)
                    found = hashes[part.first[i] + at]
                    spread = found % np.repeat(parts[own], size).astype(U64)
                    block = (np.repeat(anchor[own], size).view(U64) + spread) % U64(buckets)
                    windows.append(np.column_stack(
                        [found.view(np.int64), np.full(len(at), ids[row]),
                         np.full(len(at), text_hashes[row]), at]))
                    blocks.append(block.astype(np.int32))
                    waiting += len(at)
                    if waiting > _FLUSH:
                        yield routed(windows, blocks)
                        windows, blocks, waiting = [], [], 0
        if windows:
            yield routed(windows, blocks)

    by_row = wanted.groupBy("id", "text_hash").agg(
        F.collect_set(F.struct("anchor", "start", "windows", "parts")).alias("segments"))
    return (rows.join(by_row, ["id", "text_hash"]).select("id", "text_hash", "text", "segments")
            .mapInArrow(load, "block int, windows binary"))


def _common(runs: Ranges, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many windows from `left` on equal those from `right` on: at least 1, up to `limit`."""
    least, most = np.ones_like(limit), limit
    while (least < most).any():
        middle = (least + most + 1) // 2
        same = runs.of(left, left + middle) == runs.of(right, right + middle)
        least, most = np.where(same, middle, least), np.where(same, most, middle - 1)
    return least


def parse(windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Factors (id, text hash, start, end, earlier id, start there) of a block's windows.

    windows: rows of hashes, ids, text hashes and positions. The reference of a window is its
    first place in the document with the smallest id. Factors lie in documents with greater
    ids; they may overlap by the words of the windows that reach over their ends.
    """
    windows = windows[:, np.lexsort((windows[3], windows[2], windows[1]))]
    step = np.diff(windows[1:], axis=1, prepend=windows[1:, :1] - 1)
    same_text = (step[0] == 0) & (step[1] == 0)
    once = ~(same_text & (step[2] == 0))  # a row that is there twice has its windows twice
    opens = ~(same_text & (step[2] == 1))[once]
    hashes, ids, text_hashes, at = windows[:, once]
    stop = np.append(np.flatnonzero(opens), len(at))[np.cumsum(opens)]
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    source = first[which]
    repeated = np.flatnonzero(ids[source] < ids)
    runs = Ranges(hashes.view(U64))
    factors = [np.zeros((3, 0), np.int64)]
    begin = repeated[np.diff(stop[repeated], prepend=-1) != 0]
    while len(begin):
        there = source[begin]
        length = _common(runs, begin, there, np.minimum(stop[begin] - begin, stop[there] - there))
        factors.append(np.stack([begin, length, there]))
        later = np.searchsorted(repeated, begin + length)
        more = later < len(repeated)
        following = repeated[later[more]]
        begin = following[stop[following] == stop[begin[more]]]
    begin, length, there = np.hstack(factors)
    return (ids[begin], text_hashes[begin], at[begin], at[begin] + length + WINDOW - 1,
            ids[there], at[there])


_FACTORS = ("id", "text_hash", "start", "end", "earlier_id", "earlier_start")


def _factors(rows: DataFrame) -> DataFrame:
    buckets = 4 * partitions(rows.sparkSession)
    segments = _segments(rows)
    texts = staged(segments.groupBy("anchor", "words").agg(
        F.min(F.struct("id", "text_hash", "start", "windows")).alias("first"), F.count("*").alias("copies")),
        "distinct-segments")
    again = staged(segments.join(
        texts.filter("copies > 1").select("anchor", "words", "first"), ["anchor", "words"]
    ).filter("struct(id, text_hash, start) > struct(first.id, first.text_hash, first.start)")
        .drop("words"), "segments-again")
    whole = again.filter("id > first.id").select(
        "id", "text_hash", "start", (F.col("start") + F.col("windows") + (WINDOW - 1)).alias("end"),
        F.col("first.id").alias("earlier_id"), F.col("first.start").alias("earlier_start"))
    # An anchor among very many different texts has its windows spread over several blocks.
    contested = texts.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select(
        "anchor", F.ceil(F.col("n") / SEGMENTS_PER_PART).cast("int").alias("parts"))
    holders = texts.select("anchor", "first.*").union(
        again.filter("id = first.id").select("anchor", "id", "text_hash", "start", "windows"))
    wanted = holders.join(contested, "anchor")

    def factor(table: pa.Table) -> pa.Table:
        blobs = [np.frombuffer(x.as_py(), np.int64).reshape(4, -1) for x in table["windows"]]
        return pa.table(dict(zip(_FACTORS, parse(np.hstack(blobs)))))

    partial = _block_windows(rows, wanted, buckets).groupBy("block").applyInArrow(
        factor, "id long, text_hash long, start long, end long, earlier_id long, earlier_start long")
    return whole.select(*[F.col(c).cast("long") for c in _FACTORS]).union(partial)


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(text_col).cast("string")
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"),
                       F.xxhash64(text).alias("text_hash"), text.alias("text"))


def repeated_factors(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Word ranges [start, end) of documents that stand in an earlier document as well.

    Each has WINDOW words or more and says where: earlier_id, earlier_start. Ranges may
    overlap. Texts with the same id are told apart by text_hash. A null id is smaller than any
    other.
    """
    return _factors(_rows(docs, id_col, text_col))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, n_words, n_removed, kept_text.

    Removed is every word inside a window that also starts in a document with a smaller id;
    the other words are joined by single spaces. Null and empty texts have no words, texts
    under WINDOW words stay whole. Rows with equal ids, or without ids, never shorten each
    other. An empty table gives no rows.
    """
    rows = _rows(docs, id_col, text_col)
    ranges = _factors(rows).groupBy("id", "text_hash").agg(
        F.collect_list(F.struct("start", "end")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            total, removed, kept = [], [], []
            for text, ranges in zip(batch["text"], batch["ranges"]):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if ranges.is_valid:
                    steps = np.zeros(len(words) + 1, np.int64)
                    for name, step in (("start", 1), ("end", -1)):
                        places = np.minimum(ranges.values.field(name).to_numpy(), len(words))
                        np.add.at(steps, places, step)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept_text"])

    cut_rows = rows.join(ranges, ["id", "text_hash"], "left").select(
        "id", "text", "ranges").mapInArrow(
        cut, "id long, n_words long, n_removed long, kept_text string")
    return cut_rows.withColumn("id", F.nullif("id", F.lit(_NO_ID))).withColumnRenamed("id", id_col)


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    cut = without_repeats(read_documents(spark, data_dir))
    return cut.select("doc_id", "n_words", "n_removed",
                      F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
