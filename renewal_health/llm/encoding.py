"""Token ids of whole texts, with the tokenizers library, for executors.

Pre-tokenizers of byte-level vocabularies cut a text before every single space between
two visible characters, so the pieces between such spaces are encoded once and looked up
afterwards. Other tokenizers get whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np

_SPACE = "\u0120"  # how byte-level vocabularies write a space
TOKENIZER_FILE = "byte_bpe_50k.json"
# Memory of a remembered piece: for the entry, and for each character and its ids.
_PIECE_BYTES, _CHARACTER_BYTES = 150, 14


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text; by default TOKENIZER_FILE in the folder TOKENIZER_DIR.

    It is read where the job starts and sent to the executors with the task; its size is
    that of a vocabulary.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)) as file:
        return file.read()


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids; remembers pieces of text up to
    about `room` bytes of memory, in all scripts and however long pieces are."""

    _cut = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, definition: str, room: int = 250 << 20) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        before = parts.get("pre_tokenizer") or {}
        self._by_piece = (parts.get("normalizer") is None and before.get("type") == "ByteLevel"
                          and before.get("use_regex", True)
                          and not before.get("add_prefix_space")
                          and not any(" " in t["content"] or t.get("lstrip") or t.get("rstrip")
                                      for t in parts.get("added_tokens") or []))
        vocabulary = self._tokenizer.get_vocab()
        self._opens = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._opens[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True
        self._room = room
        self._known: dict[str, bytes | None] = {}
        self._held = 0

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _apart(self, pieces: list[str], step: int = 256) -> Iterator[bytes]:
        """Ids of each piece with a space before it; encoded many at a time.

        A token that begins with a space begins a piece, and no other token does.
        """
        groups = [pieces[i:i + step] for i in range(0, len(pieces), step)]
        for group, ids in zip(groups, self._whole([" " + " ".join(group) for group in groups])):
            first = np.flatnonzero(self._opens[np.frombuffer(ids, "<u4")]) * 4
            if len(first) == len(group):
                ends = [*first[1:].tolist(), len(ids)]
                yield from map(ids.__getitem__, map(slice, first.tolist(), ends))
            else:
                yield from self._whole([" " + piece for piece in group])

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self._by_piece:
            return self._whole(texts)
        pieces = [text.split(" ") for text in texts]
        new = set(filterfalse(self._known.__contains__, chain.from_iterable(pieces)))
        self._held += _PIECE_BYTES * len(new) + _CHARACTER_BYTES * sum(map(len, new))
        # White space at a piece's edge belongs to the spaces around it: no piece for those.
        plain = [p for p in new if p and not p[0].isspace() and not p[-1].isspace()]
        self._known.update(dict.fromkeys(new))
        self._known.update(zip(plain, self._apart(plain)))
        out, known = [], self._known
        for text, own, first in zip(texts, pieces, self._whole([p[0] for p in pieces])):
            found = list(map(known.__getitem__, own))
            if None in found:
                out.append(self._uneven(text))
            else:
                found[0] = first
                out.append(b"".join(found))
        if self._held > self._room:
            self._known, self._held = {}, 0
        return out

    def _uneven(self, text: str) -> bytes:
        first, *rest = self._cut.split(text)
        new = [p for p in rest if self._known.get(p) is None]
        found = dict(zip(new, self._whole([" " + p for p in new])))
        return self._whole([first])[0] + b"".join(self._known.get(p) or found[p] for p in rest)


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(definition)


def encoded(definition: str, texts: list[str | None], step: int = 200):
    """Ids of each text, a few hundred texts at a time; a null text has none."""
    own = encoder(definition)
    for i in range(0, len(texts), step):
        yield from own.encode([t or "" for t in texts[i:i + step]])
