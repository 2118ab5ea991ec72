"""Distances of sources and their typical terms against plain counting."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from renewal_health.llm import source_divergence
from renewal_health.llm.source_divergence import divergence_audit


def audit_by_counting(rows, least: int, top: int) -> set[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        terms = re.findall("[^\x00-\x60\x7b-\x7f]+", lower)
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        together = sum(groups.values(), Counter())

        def p(c: Counter) -> dict[str, int]:
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        q = p(together)
        for source, c in groups.items():
            mine = p(c)
            pairs = [(-sum(abs(mine[t] - x) for t, x in p(d).items()), other.encode())
                     for other, d in groups.items() if other != source]
            terms = [(q[t] - mine[t], t.encode()) for t in kept if c[t] and mine[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item.decode(), -value, rank)
                        for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("entries_per_task", [10, 1_000_000])
def test_same_audit_as_by_counting(spark, monkeypatch, entries_per_task):
    monkeypatch.setattr(source_divergence, "ENTRIES_PER_TASK", entries_per_task)
    rng = np.random.default_rng(3)
    words = ["The", "the", "Éa", "éa", "x1y", "--", "don't", "中文", "a\x00b", *map("w{}".format, "abcdefgh")]
    rows = [(None, None, None), ("", "en", "silent"), (" 12 ", "xx", "s1"), ("one", "xx", None)]
    for i in range(400):
        source = int(rng.integers(0, 6))
        weights = rng.dirichlet(np.ones(len(words)) * (1 + source))
        rows.append((" ".join(rng.choice(words, rng.integers(0, 30), p=weights).tolist()),
                     "en" if i % 3 else None, f"s{source}" if source else None))
    docs = spark.createDataFrame([(*r, 1) for r in rows],
                                 "text string, lang string, source string, term int").repartition(3)
    got = [tuple(r) for r in divergence_audit(docs, min_documents=12, top_terms=4).collect()]
    want = audit_by_counting(rows, 12, 4)
    assert len(got) == len(want) and set(got) == want


def test_no_rows(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence_audit(docs).count() == 0
