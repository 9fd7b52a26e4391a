"""Byte-level BPE encoding and decoding with a segment tree of pair ranks.

The bytes of a word start as its parts. A segment tree over the byte positions
holds, for every live part, the rank of the pair it forms with the next one,
and its root names the leftmost pair of the lowest rank. A merge changes three
leaves, each in logarithmic time, so even a word of a million letters is
encoded in n log n steps. Short words have equal trees, which are kept side by
side in one array and merged together, one merge of every word at a time.

Edge cases: a NULL or empty text has no ids and decodes to no bytes; decoding
returns exactly the UTF-8 bytes of the text; an id outside the vocabulary is an
error; repeated rows are encoded alike.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.pieces import PieceEncoder, small_batches

#: The split pattern that belongs to the rank files, as their publisher states it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_50k.tiktoken"

#: Sizes of the trees that are merged side by side, and how many of them; longer words are merged on their own.
SIZES = (8, 16, 32)
TOGETHER = 20_000


def rank_file(folder: str | None = None) -> bytes:
    """The rank file's content, from ``folder`` or the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank; a line holds the token in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: pairs merged from the lowest rank up, the leftmost first."""
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    size = 1 << (n - 1).bit_length()
    none = (len(ranks) + 1) * size
    end = list(range(1, n + 1))  # where the part that starts here ends
    before = list(range(-1, n - 1))  # where the part before it starts

    def pair(start: int, stop: int) -> int:
        rank = ranks.get(word[start:stop])
        return none if rank is None else rank * size + start

    tree = [none] * (2 * size)
    for i in range(n - 1):
        tree[size + i] = pair(i, i + 2)
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(start: int, value: int) -> None:
        node = size + start
        tree[node] = value
        while node > 1:
            node >>= 1
            low = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == low:
                break
            tree[node] = low

    while tree[1] < none:
        left = tree[1] % size
        right = end[left]
        stop = end[left] = end[right]
        put(right, none)
        if stop < n:
            before[stop] = left
            put(left, pair(left, end[stop]))
        else:
            put(left, none)
        if before[left] >= 0:
            put(before[left], pair(before[left], stop))

    ids, start = [], 0
    while start < n:
        ids.append(ranks[word[start : end[start]]])
        start = end[start]
    return ids


class PairRanks:
    """Ranks of neighbouring tokens, for many pairs at once: what ``ranks`` says of their bytes put together."""

    def __init__(self, ranks: dict[bytes, int]):
        rank_of = ranks.get
        pairs = sorted(
            (left << 32 | right, rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := rank_of(token[:cut])) is not None and (right := rank_of(token[cut:])) is not None
        )
        self.none = len(ranks) + 1
        self.keys, self.ranks = (np.array(column, np.int64) for column in zip(*pairs)) if pairs else (np.zeros(1, np.int64) - 1,) * 2
        self.bytes = np.array([rank_of(bytes([byte]), -1) for byte in range(256)], np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], self.none)


def merge_words(words: list[bytes], size: int, pairs: PairRanks) -> list[bytes]:
    """Like ``merge_word`` for words of up to ``size`` bytes, a power of two; ids as bytes.

    Row ``w`` of every table belongs to word ``w``. ``ids`` holds the token that
    starts at each byte, ``after`` and ``before`` where the neighbouring parts start.
    """
    count = len(words)
    lengths = np.fromiter(map(len, words), np.int64, count)
    text = np.frombuffer(b"".join(word.ljust(size, b"\0") for word in words), np.uint8).reshape(count, size)
    place = np.arange(size)
    ids = pairs.bytes[text]
    live = place < lengths[:, None]
    after = np.tile(place + 1, (count, 1))
    before = np.tile(place - 1, (count, 1))
    none = pairs.none * size
    tree = np.full((count, 2 * size), none)
    first, second = np.nonzero(live[:, 1:])
    rank = pairs(ids[first, second], ids[first, second + 1])
    tree[first, size + second] = np.where(rank < pairs.none, rank * size + second, none)
    node = size
    while node > 1:
        tree[:, node // 2 : node] = np.minimum(tree[:, node : 2 * node : 2], tree[:, node + 1 : 2 * node : 2])
        node //= 2

    def put(word: np.ndarray, start: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """Store the rank of the pair that starts at ``start`` and update the tree above it."""
        rank = pairs(left, right)
        climb(word, start, np.where(rank < pairs.none, rank * size + start, none))

    flat, width = tree.ravel(), 2 * size

    def climb(word: np.ndarray, start: np.ndarray, value: np.ndarray | int) -> None:
        row, node = word * width, start + size
        flat[row + node] = value
        while node.size and node[0] > 1:
            node = node >> 1
            child = row + 2 * node
            flat[row + node] = np.minimum(flat[child], flat[child + 1])

    word = np.flatnonzero(tree[:, 1] < none)
    while len(word):
        best = tree[word, 1]
        left = best % size
        right = after[word, left]
        stop = after[word, right]
        ids[word, left] = best // size
        live[word, right] = False
        after[word, left] = stop
        climb(word, right, none)
        follows = stop < lengths[word]
        w, start, end = word[follows], left[follows], stop[follows]
        before[w, end] = start
        put(w, start, ids[w, start], ids[w, end])
        climb(word[~follows], left[~follows], none)
        leads = left > 0
        w, start = word[leads], left[leads]
        earlier = before[w, start]
        put(w, earlier, ids[w, earlier], ids[w, start])
        word = word[tree[word, 1] < none]

    ends = np.cumsum(live.sum(axis=1)) * 4
    packed = ids[live].astype("<u4").tobytes()
    return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


@lru_cache(maxsize=2)
def _encoder(content: bytes, pattern: str) -> PieceEncoder:
    """One encoder per worker process, so that tasks share what it remembers."""
    ranks = parse_ranks(content)
    pairs = PairRanks(ranks)
    spaces = pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
    split = regex.compile(spaces).findall

    def encode(pieces: list[str]) -> list[bytes]:
        words = [split(piece) for piece in pieces]
        known, by_size = {}, {size: ([], []) for size in SIZES}
        for word in set().union(*words):
            data = word.encode()
            rank = ranks.get(data)
            if rank is not None:
                known[word] = rank.to_bytes(4, "little")
            elif len(data) > SIZES[-1]:
                known[word] = np.array(merge_word(data, ranks), "<u4").tobytes()
            else:
                texts, parts = by_size[next(size for size in SIZES if len(data) <= size)]
                texts.append(word)
                parts.append(data)
        for size, (texts, parts) in by_size.items():
            for start in range(0, len(parts), TOGETHER):
                known.update(zip(texts[start : start + TOGETHER], merge_words(parts[start : start + TOGETHER], size, pairs)))
        return [b"".join(map(known.__getitem__, found)) for found in words]

    return PieceEncoder(encode, remembered=250_000)


@lru_cache(maxsize=2)
def _vocabulary(content: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(content).items()}


def encode(
    docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """(key, n_tokens, ids): ids are little-endian unsigned 32-bit numbers in one binary value."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, pattern)
        for batch in small_batches(batches):
            ids = encoder(batch.column(1).to_pylist())
            counts = pa.array([len(i) // 4 for i in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, pa.array(ids, pa.binary())], names=[key, "n_tokens", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks: bytes, key: str = "doc_id") -> DataFrame:
    """(key, n_tokens, ids, decoded): the bytes that the ids of ``encode`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _vocabulary(shared.value).__getitem__
        for batch in small_batches(batches):
            texts = [b"".join(map(token, np.frombuffer(i.as_py(), "<u4").tolist())) for i in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[key, "n_tokens", "ids", "decoded"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, "n_tokens", "ids").mapInArrow(run, f"`{key}` {kind}, n_tokens long, ids binary, decoded binary")


def round_trip(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, ids_sha256, decoded_sha256) of every document, encoded and decoded again."""
    return decode(encode(docs, ranks, key, text), ranks, key).select(
        key, "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
