"""Runs and collapsed texts against a search that tries every period at every word."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from renewal_health.llm.periodic_runs import repeated_runs, run_digests


def runs_by_trial(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                continue
            if i + period - start >= max(6, 4 * period):
                found.setdefault((start, i + period - start), period)
            start = i + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def collapsed_by_trial(words: list[str]) -> str:
    dropped = {i for s, n, q in runs_by_trial(words) for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts of short cycles that follow and overlap each other, and odd ones."""
    rng = np.random.default_rng(11)
    out = [None, "", " \n\t ", "a", "a " * 5, "a " * 6, "  " * 7, "ab " * 3000 + "c", "é é É " * 4]
    for _ in range(300):
        words: list[str] = []
        for _ in range(rng.integers(1, 6)):
            cycle = rng.choice(list("abcd")[:rng.integers(1, 5)], rng.integers(1, 8)).tolist()
            words += (cycle * 9)[:rng.integers(1, 50)]
        out.append(str(rng.choice([" ", "\n", " \t"])).join(words))
    return out


def test_same_runs_as_by_trial(spark, texts):
    rows = [(i if i else None, t, "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string").repartition(5)
    got = {r["doc_id"]: r for r in repeated_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        row = got[i or None]
        assert [tuple(r) for r in row["runs"]] == runs_by_trial(words)
        assert row["collapsed"] == collapsed_by_trial(words)


def test_digests(spark):
    docs = spark.createDataFrame(
        [(1, "x " + "a b " * 4 + "c " * 8), (2, "no runs"), (2, "no runs")], "doc_id long, text string")
    first, *others = run_digests(repeated_runs(docs)).orderBy("doc_id").collect()
    assert first[:6] == (1, 2, 1, 8, 2, 4000)
    assert first["runs_sha256"] == hashlib.sha256(b"1,8,2\n9,8,1\n").hexdigest()
    assert first["collapsed_sha256"] == hashlib.sha256(b"x a b c").hexdigest()
    assert [r[:6] for r in others] == [(2, 0, None, None, None, None)] * 2
    assert others[0]["runs_sha256"] == hashlib.sha256(b"").hexdigest()


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_runs(docs).count() == 0
