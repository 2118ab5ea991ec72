"""Passages that repeat themselves: the same words over and over, four times or more.

The words of a text are compressed by Re-Pair: the most frequent pair of neighbours
becomes a symbol of its own until no pair repeats. A repetition lies across the boundary
of some rule's two halves, so each rule is searched once, around its boundary, and what
is found holds wherever the rule is used. Parts of longer runs are merged into them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewal_health.llm.text_arrays import U64, Ranges, Words, few_rows, mixed, words_of

MIN_REPEATS = 4
MIN_WORDS = 6
# Candidates for a period that are tried at once.
_TRIED_AT_ONCE = 1 << 20


class Rules(NamedTuple):
    """Binary rules: the words of rule r are seq[start[r]:end[r]], its halves meet at
    middle[r]. Use u of a rule is rule[u] at word at[u]."""

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    rule: np.ndarray
    at: np.ndarray


def _ragged(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes: the group of each member and its number in it."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def _repeating_stretches(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words that can belong to a run, and the stretch each one is in.

    A run has each of its pairs of neighbours three times or more, so a rarer pair ends a
    stretch, and most of an ordinary text is done here.
    """
    pair = symbols[:-1] * (int(symbols.max(initial=0)) + 1) + symbols[1:]
    _, kind, count = np.unique(pair, return_inverse=True, return_counts=True)
    often = (count[kind] >= MIN_REPEATS - 1) & (text[:-1] == text[1:])
    edge = np.flatnonzero(np.diff(often, prepend=False, append=False))
    start, end = edge[::2], edge[1::2] + 1
    long = end - start >= MIN_WORDS
    stretch, offset = _ragged((end - start)[long])
    return start[long][stretch] + offset, stretch


def _chosen_pairs(symbol: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs to replace next, and a number for each kind of pair.

    A pair is taken if no pair that shares a symbol with it is more frequent. Replacing others
    can't change its count, so its turn would come with the same places if only the most
    frequent pair of all were replaced each time.
    """
    places = np.flatnonzero(joined)
    left, right = symbol[places], symbol[places + 1]
    base = int(symbol.max(initial=0)) + 1
    pairs, kind, count = np.unique(left * base + right, return_inverse=True, return_counts=True)
    rank = np.empty(len(pairs), np.int64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(pairs))
    rank[count < 2] = len(pairs)
    best = np.full(base, len(pairs))
    np.minimum.at(best, pairs // base, rank)
    np.minimum.at(best, pairs % base, rank)
    taken = (count > 1) & (rank == best[pairs // base]) & (rank == best[pairs % base])
    places, kind = places[taken[kind]], kind[taken[kind]]
    # Of a symbol repeated side by side, every second place is a pair.
    opens = np.diff(places, prepend=-2) > 1
    opens[1:] |= kind[1:] != kind[:-1]
    nth = np.arange(len(places)) - np.maximum.accumulate(np.where(opens, np.arange(len(places)), 0))
    places, kind = places[nth % 2 == 0], kind[nth % 2 == 0]
    return places, np.unique(kind, return_inverse=True)[1]


def compress(symbols: np.ndarray, stretch: np.ndarray) -> Rules:
    """Re-Pair over all stretches at once; rules never reach across stretches.

    What is left of a stretch when no pair repeats is joined by halves, so that every
    stretch ends as one symbol.
    """
    symbol, size = symbols, np.ones(len(symbols), np.int64)
    at = np.arange(len(symbols))
    parts, n_rules, next_symbol = [], 0, int(symbols.max(initial=0)) + 1
    while len(joined := stretch[at[:-1]] == stretch[at[1:]]) and joined.any():
        places, kind = _chosen_pairs(symbol, joined)
        if not len(places):
            first = np.searchsorted(stretch[at], stretch[at])
            places = np.flatnonzero(joined & ((np.arange(len(at)) - first)[:-1] % 2 == 0))
            kind = np.arange(len(places))
        one = np.unique(kind, return_index=True)[1]
        begin, half = at[places], size[places]
        total = half + size[places + 1]
        parts.append((begin[one], (begin + half)[one], (begin + total)[one],
                      n_rules + kind, begin))
        symbol, size = symbol.copy(), size.copy()
        symbol[places], size[places] = next_symbol + kind, total
        n_rules, next_symbol = n_rules + len(one), next_symbol + len(one)
        stays = np.ones(len(at), bool)
        stays[places + 1] = False
        symbol, size, at = symbol[stays], size[stays], at[stays]
        symbol = np.unique(symbol, return_inverse=True)[1]
        next_symbol = int(symbol.max()) + 1
    empty = np.zeros(0, np.int64)
    return Rules(*(np.concatenate(x) for x in zip(*parts))) if parts else Rules(*[empty] * 5)


def _agreement(words: Ranges, a: np.ndarray, b: np.ndarray, room: np.ndarray,
               step: int) -> np.ndarray:
    """How many words from a and b on agree, at most `room`; backwards if step is -1."""
    length = np.zeros(len(a), np.int64)
    jump = 1 << int(room.max(initial=0)).bit_length()
    while jump:
        tried = length + jump
        fits = np.flatnonzero(tried <= room)
        x, y, n = a[fits], b[fits], tried[fits]
        same = (words.of(x, x + n) == words.of(y, y + n) if step > 0
                else words.of(x - n, x) == words.of(y - n, y))
        length[fits[same]] = n[same]
        jump >>= 1
    return length


def _runs_at_boundaries(symbols: np.ndarray, rules: Rules) -> tuple[np.ndarray, ...]:
    """Rule, start, end and period of the runs around each rule's boundary, inside the rule.

    A run of four periods has two of them on one side of the boundary, next to it.
    """
    words, found = Ranges(mixed(symbols.astype(U64))), []
    tries = (rules.end - rules.start) // MIN_REPEATS
    stops = np.searchsorted(np.cumsum(tries), np.arange(
        _TRIED_AT_ONCE, int(tries.sum()) + _TRIED_AT_ONCE, _TRIED_AT_ONCE), "right") + 1
    begin = 0
    for stop in np.minimum(stops, len(tries)):
        owner, period = _ragged(tries[begin:stop])
        owner, period, begin = owner + begin, period + 1, max(begin, stop)
        for side in (0, -2):
            lo, hi, a = rules.start[owner], rules.end[owner], rules.middle[owner] + side * period
            fits = np.flatnonzero((a >= lo) & (a + 2 * period <= hi))
            fits = fits[symbols[a[fits]] == symbols[a[fits] + period[fits]]]
            a, q = a[fits], period[fits]
            same = words.of(a, a + q) == words.of(a + q, a + 2 * q)
            fits, a, q = fits[same], a[same], q[same]
            end = a + q + _agreement(words, a, a + q, hi[fits] - a - q, 1)
            start = a - _agreement(words, a, a + q, a - lo[fits], -1)
            long = end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * q)
            found.append((owner[fits][long], start[long], end[long], q[long]))
    rule, start, end, period = (np.concatenate(x) for x in zip(*found))
    # The same words with a multiple of their period are the same run.
    order = np.lexsort((period, end, start, rule))
    rule, start, end, period = (x[order] for x in (rule, start, end, period))
    new = np.ones(len(rule), bool)
    new[1:] = (np.diff(rule) != 0) | (np.diff(start) != 0) | (np.diff(end) != 0)
    return rule[new], start[new], end[new], period[new]


def runs_of(symbols: np.ndarray, stretch: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end and smallest period of every maximal run, by start, then period."""
    none = np.zeros(0, np.int64)
    if not len(symbols):
        return none, none, none
    rules = compress(symbols, stretch)
    rule, start, end, period = _runs_at_boundaries(symbols, rules)
    first = np.searchsorted(rule, np.arange(len(rules.start) + 1))
    use, nth = _ragged(np.diff(first)[rules.rule])
    one = first[rules.rule[use]] + nth
    moved = rules.at[use] - rules.start[rule[one]]
    start, end, period = start[one] + moved, end[one] + moved, period[one]
    # A part of a longer run lies inside it and has the same period.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(period * (len(symbols) + 1) + end)
    whole = np.ones(len(start), bool)
    whole[1:] = reach[1:] > reach[:-1]
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _kept_text(words: Words, kept: np.ndarray) -> list[bytes]:
    """The kept words of each text, joined by one space."""
    edges = np.zeros(len(words.data) + 2, np.int8)
    edges[words.start[kept]] += 1
    edges[words.end[kept]] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    data = np.append(words.data, np.uint8(32))
    last = np.zeros(len(kept), bool)
    last[words.first[1:][np.diff(words.first) > 0] - 1] = True
    spaces = words.end[kept & ~last]
    data[spaces], inside[spaces] = 32, True
    size = np.cumsum(inside)
    data = data[inside].tobytes()
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if a == b:
            out.append(b"")
        else:
            begin, end = words.start[a], words.end[b - 1]
            out.append(data[size[begin] - inside[begin]:size[end - 1]].rstrip(b" "))
    return out


def _slice_runs(words: Words) -> tuple[list[list[dict]], list[bytes]]:
    """Per text of a slice: its runs, and its text without their repeats."""
    n = len(words.hashes)
    text, number = _ragged(np.diff(words.first))
    symbols = np.unique(mixed(words.hashes + text.astype(U64)), return_inverse=True)[1]
    where, stretch = _repeating_stretches(symbols, text) if n else (np.zeros(0, np.int64),) * 2
    start, end, period = runs_of(np.unique(symbols[where], return_inverse=True)[1], stretch)
    first_word, size = where[start], end - start
    covered = np.zeros(n + 1, np.int64)
    np.add.at(covered, first_word + period, 1)
    np.add.at(covered, first_word + size, -1)
    runs: list[list[dict]] = [[] for _ in words.texts]
    for i, s, length, q in zip(text[first_word].tolist(), number[first_word].tolist(),
                               size.tolist(), period.tolist()):
        runs[i].append({"start": s, "length": length, "period": q})
    return runs, _kept_text(words, np.cumsum(covered[:-1]) == 0)


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, runs (start, length, period), collapsed text.

    A run is a longest stretch of words that repeats its first `period` words, four periods
    and six words at least; words are numbered from 0. `collapsed` has each run's first
    period only, and one space between words. Null and empty texts have no runs and an empty
    collapsed text; repeated rows and null ids are rows like any other.
    """
    schema = pa.schema([("runs", pa.list_(pa.struct(
        [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
        ("collapsed", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            for words in words_of(batch.column(1)):
                runs, texts = _slice_runs(words)
                rows = batch.column(0).slice(words.texts.start, len(words.texts))
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array(runs, schema.field(0).type),
                     pa.array(texts, pa.binary()).cast(pa.string())],
                    names=[id_col, "runs", "collapsed"])

    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    id_type = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(search, f"`{id_col}` {id_type}, runs array<struct<start:bigint,"
                                    "length:bigint,period:bigint>>, collapsed string")


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of `repeated_runs`: number of runs, the longest, digests of runs and text.

    Of equally long runs the first counts, then the one with the smallest period. A text
    without runs has nulls for the longest.
    """
    longest = F.get(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length")))), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]),
        F.lit("\n")))
    return found.select(id_col, "collapsed", F.size("runs").cast("long").alias("n_runs"),
                        longest.alias("_longest"), F.array_join(lines, "").alias("_lines")).select(
        id_col, "n_runs", "_longest.start", "_longest.length", "_longest.period",
        F.expr("1000 * _longest.length div _longest.period").alias("exponent_milli"),
        F.sha2("_lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
