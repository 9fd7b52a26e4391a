"""Token files: the corpus as Huffman-coded id blocks in document order.

The documents are encoded once with a tokenizer of the tokenizers library; the
ids' counts over the whole corpus give one canonical code. Then documents are
range-partitioned by key and written as blocks of about ``BLOCK_IDS`` ids.
A block holds whole documents and decodes on its own: it lists its documents'
keys and lengths, and the bit offset of every ``STRIDE``-th id, from which
runs are decoded side by side.

The files are Parquet tables in one folder: ``code`` (id, bits) and ``blocks``
(part, block, keys, counts, checkpoints, packed), so writes commit atomically
and a lost executor's task is simply repeated.

Edge cases: a NULL or empty text holds just the end id; documents with equal
keys are ordered by their ids' checksum; a document longer than a block gets a
block of its own; an empty table gives files without blocks.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import huffman
from starmart.llm.pieces import PieceEncoder, small_batches
from starmart.storage import drop, new_folder, save

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK_IDS = 65_536
STRIDE = 128

_BLOCKS = (
    "part int, block int, keys array<{key}>, counts array<long>, checkpoints binary, packed binary"
)


class TokenFiles(NamedTuple):
    """Folder of a written token corpus and the type of its document keys."""

    folder: str
    key_type: str


def tokenizer_file(folder: str | None = None) -> bytes:
    """The tokenizer's JSON, from ``folder`` or the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> PieceEncoder:
    """One encoder per worker process, so that tasks share what it remembers."""
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True

    model = tokenizer.model
    letters = _byte_letters()

    @lru_cache(maxsize=300_000)
    def encode_part(part: str) -> bytes:
        if part.removeprefix(" ").isalpha():  # one word: the model alone gives the same ids sooner
            if part.isascii():
                word = part.replace(" ", letters[ord(" ")])
            else:
                word = part.encode().decode("latin-1").translate(letters)
            return array("I", [token.id for token in model.tokenize(word)]).tobytes()
        return array("I", tokenizer.encode(part, add_special_tokens=False).ids).tobytes()

    single = {mark: encode_part(mark) for mark in "\n.,;:!?"}

    def encode(pieces: list[str]) -> list[bytes]:
        """The newline before a word and the mark that ends it are tokens of their own; the words between repeat more."""
        result = []
        for piece in pieces:
            start = end = b""
            if piece[-1:] in single and piece[-2:-1].isalpha():
                piece, end = piece[:-1], single[piece[-1]]
            if piece[:1] == "\n" and piece[1:].isalpha():
                piece, start = piece[1:], single["\n"]
            result.append(start + encode_part(piece) + end)
        return result

    return PieceEncoder(encode, remembered=300_000)


def _byte_letters() -> dict[int, str]:
    """The visible letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on, in order.
    """
    itself = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in itself]
    return {byte: chr(0x100 + i) for i, byte in enumerate(others)}


def tokenized(docs: DataFrame, tokenizer: bytes, key: str, text: str, end_id: int) -> DataFrame:
    """(key, check, ids) of every document, saved; ids are unsigned numbers of 16 or 32 bits."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    width = _width(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in small_batches(batches):
            found = encoder(batch.column(1).to_pylist())
            ids = [np.frombuffer(i + end, "<u4").astype(width).tobytes() for i in found]
            checks = pa.array(map(zlib.crc32, ids), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), checks, pa.array(ids, pa.binary())], names=["key", "check", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return save(docs.select(key, text).mapInArrow(run, f"key {kind}, check long, ids binary"), "zstd")


@lru_cache(maxsize=2)
def _width(tokenizer: bytes) -> str:
    return "<u2" if Tokenizer.from_buffer(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"


def id_counts(rows: DataFrame, width: str) -> DataFrame:
    """(id, n) over all documents; a task sends one row per distinct id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_py(), width))
                if len(found) > len(total):
                    found[: len(total)] += total
                    total = found
                else:
                    total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    return rows.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _code(counts: DataFrame) -> np.ndarray:
    """Code length of every id; the counts are bounded by the vocabulary."""
    table = counts.toPandas()
    by_id = np.zeros(int(table["id"].max()) + 1 if len(table) else 1, np.int64)
    by_id[table["id"].to_numpy(np.int64)] = table["n"].to_numpy(np.int64)
    return huffman.code_lengths(by_id)


def _block(code: huffman.Code, ids: list[np.ndarray]) -> tuple[list[int], bytes, bytes]:
    """Lengths of the documents, checkpoints and packed ids of one block."""
    packed, starts = huffman.encode(np.concatenate(ids), code)
    return [len(i) for i in ids], starts[::STRIDE].astype("<u4").tobytes(), packed


def write(
    docs: DataFrame,
    tokenizer: bytes,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = END_ID,
) -> TokenFiles:
    """Tokenize the documents and write them in ascending order of their keys."""
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()
    width = _width(tokenizer)
    rows = tokenized(docs, tokenizer, key, text, end_id)
    lengths = _code(id_counts(rows, width))
    used = np.flatnonzero(lengths)
    files = TokenFiles(new_folder(spark), kind)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id long, bits int").coalesce(1).write.parquet(f"{files.folder}/code")
    schema = _BLOCKS.format(key=kind)
    keys_type = pa.list_(_arrow_type(docs, key))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, block = huffman.build(lengths), TaskContext.get().partitionId(), 0
        keys, ids, held = [], [], 0

        def flush() -> pa.RecordBatch:
            counts, checkpoints, packed = _block(code, ids)
            columns = [
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([keys], keys_type),
                pa.array([counts], pa.list_(pa.int64())), pa.array([checkpoints], pa.binary()), pa.array([packed], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["part", "block", "keys", "counts", "checkpoints", "packed"])

        for batch in batches:
            for doc, found in zip(batch.column(0).to_pylist(), batch.column(1)):
                new = np.frombuffer(found.as_py(), width)
                if held and held + len(new) > BLOCK_IDS:
                    yield flush()
                    keys, ids, held, block = [], [], 0, block + 1
                keys.append(doc)
                ids.append(new)
                held += len(new)
        if held:
            yield flush()

    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = rows.repartitionByRange(parts, "key", "check").sortWithinPartitions("key", "check")
    ordered.select("key", "ids").mapInArrow(run, schema).write.option("compression", "none").parquet(f"{files.folder}/blocks")
    drop(rows)
    return files


def _arrow_type(docs: DataFrame, key: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(docs.schema[key].dataType)


def read(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of every document, from the decoded blocks.

    ``start`` counts the ids of all documents before; the checksum is taken
    over the ids as little-endian unsigned 32-bit numbers.
    """
    saved = spark.read.schema("id long, bits int").parquet(f"{files.folder}/code").collect()
    lengths = np.zeros(max((r.id for r in saved), default=0) + 1, np.uint8)
    for row in saved:
        lengths[row.id] = row.bits
    blocks = spark.read.schema(_BLOCKS.format(key=files.key_type)).parquet(f"{files.folder}/blocks")
    decoded = save(_decoded(blocks, lengths, files.key_type))
    in_part = Window.partitionBy("part").orderBy("block")
    earlier = in_part.rowsBetween(Window.unboundedPreceding, -1)
    sizes = decoded.groupBy("part", "block").agg(F.sum("n_tokens").alias("n"))
    inside = sizes.withColumn("inside", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before = parts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    starts = inside.join(before, "part").select("part", "block", (F.col("inside") + F.col("before")).alias("block_start"))
    return decoded.join(starts, ["part", "block"]).select(
        "key", (F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def _decoded(blocks: DataFrame, lengths: np.ndarray, kind: str) -> DataFrame:
    """(key, part, block, offset, n_tokens, ids_crc32): each document with its place in its block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = huffman.build(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                part, block, keys, counts, checkpoints, packed = (c[row] for c in batch.columns)
                counts = np.array(counts.as_py(), np.int64)
                starts = np.frombuffer(checkpoints.as_py(), "<u4")
                runs = np.full(len(starts), STRIDE, np.int64)
                runs[-1] = counts.sum() - STRIDE * (len(starts) - 1)
                ids = huffman.decode(packed.as_py(), starts, runs, code)
                ends = np.cumsum(counts)
                checks = [zlib.crc32(ids[a:b]) for a, b in zip((ends - counts).tolist(), ends.tolist())]
                same = lambda value: pa.array(np.full(len(counts), value.as_py(), np.int32))
                columns = [keys.values, same(part), same(block), pa.array(ends - counts), pa.array(counts), pa.array(checks, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "part", "block", "offset", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(run, f"key {kind}, part int, block int, offset long, n_tokens long, ids_crc32 long")
