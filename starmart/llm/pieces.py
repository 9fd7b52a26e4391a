"""Splitting texts into pieces that a byte-level tokenizer encodes independently.

Byte-level BPE never merges across the space before a word or around a single
newline between visible characters, so a text's ids are the ids of its pieces,
cut at those places. Words repeat: the different pieces of a batch of texts are
looked up once, and only those not met lately are encoded, all in one call.

What a worker remembers is bounded: when ``remembered`` pieces are held, they
become the older generation, of which those still in use move on and the others
are forgotten. Results do not depend on it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

# A piece that follows a space is held without it; one that begins with a newline follows no space.
_CUT = re.compile(r" (?=\S)|(?<=\S)(?=\n\S)")
_OTHER_SPACE = re.compile(r"[^\S \n]")


def _pieces(text: str) -> list[str]:
    neighbours = any(pair in text for pair in ("  ", "\n\n", " \n", "\n "))
    if neighbours or text[:1].isspace() or text[-1:].isspace() or _OTHER_SPACE.search(text):
        return _CUT.split(text)
    return text.replace("\n", " \n").split(" ")  # the same cuts, found sooner


class PieceEncoder:
    """Encodes whole texts with ``encode``, which turns each of some strings into the bytes of its ids."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], remembered: int):
        self.encode, self.remembered = encode, remembered
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        if len(self.recent) > self.remembered:
            self.older, self.recent = self.recent, {}
        unknown = pieces - self.recent.keys()
        for piece in unknown & self.older.keys():
            self.recent[piece] = self.older[piece]
        new = list(unknown - self.older.keys())
        self.recent.update(zip(new, self.encode([p if p[:1] == "\n" else " " + p for p in new])))

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The bytes of the ids of every text; none for NULL."""
        split = [_pieces(text or "") for text in texts]
        firsts = self.encode([pieces.pop(0) for pieces in split])
        self._learn(set().union(*split))
        known = self.recent.__getitem__
        return [first + b"".join(map(known, pieces)) for first, pieces in zip(firsts, split)]


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that a task holds the results of few texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
