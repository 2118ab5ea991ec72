"""Header matching: which source header feeds each canonical field.

Matching works on header names only (table schemas or a file's header line), so it
is plain Python; for uploaded files it runs on the executors that parse the files.
"""

from __future__ import annotations

import difflib
import re

from renewal_health.config import FIELDS, HEADER_ALIASES, HEADER_SIMILARITY_MIN, WEEK_FIELDS

_IGNORED = re.compile(r"[\s_\-()（）]")


def normalise_header(text: str) -> str:
    """Lower-case and drop white space, '_', '-', and ASCII or full-width brackets."""
    return _IGNORED.sub("", text.lower())


def match_headers(headers: list[str] | tuple[str, ...],
                  with_weeks: bool = False) -> dict[str, str | None]:
    """Map each canonical field to the header that feeds it, or None.

    Pass 1 (fields in canonical order): the first alias equal to an unclaimed
    normalised header claims it. Pass 2 (fields still open, canonical order): the
    unclaimed header most similar to any alias (Ratcliff-Obershelp ratio) claims it
    when the ratio is at least HEADER_SIMILARITY_MIN; ties go to the greatest
    normalised header. Of headers that normalise alike, the later one counts.
    With with_weeks, week_1..week_8 are mapped from headers of exactly those names.
    """
    by_norm: dict[str, str] = {}
    for h in headers:
        by_norm[normalise_header(h)] = h
    claimed: set[str] = set()
    result: dict[str, str | None] = {f: None for f in FIELDS}
    aliases = {f: [normalise_header(a) for a in HEADER_ALIASES[f]] for f in FIELDS}

    for f in FIELDS:
        for a in aliases[f]:
            if a in by_norm and a not in claimed:
                result[f] = by_norm[a]
                claimed.add(a)
                break

    for f in FIELDS:
        if result[f] is not None:
            continue
        best: tuple[float, str] | None = None
        for a in aliases[f]:
            for norm in by_norm:
                if norm in claimed:
                    continue
                score = difflib.SequenceMatcher(None, a, norm).ratio()
                if best is None or (score, norm) > best:
                    best = (score, norm)
        if best is not None and best[0] >= HEADER_SIMILARITY_MIN:
            result[f] = by_norm[best[1]]
            claimed.add(best[1])

    if with_weeks:
        present = set(headers)
        for w in WEEK_FIELDS:
            result[w] = w if w in present else None
    return result
