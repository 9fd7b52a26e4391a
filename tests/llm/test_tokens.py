"""Byte BPE, token files and text scores."""

import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from starmart.llm import bpe, huffman, pitman_yor, token_files
from starmart.llm.pieces import PieceEncoder


def test_bpe_agrees_with_tiktoken():
    content = bpe.rank_file()
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(content), special_tokens={})
    encode = bpe._encoder(content, bpe.SPLIT_PATTERN)
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab.,  \n\t'stre\x1c\x85\xa0é漢9!😀") for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    texts += ["ab" * 5000, "a\n" * 3000]
    want = [known.encode_ordinary(text) for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(texts)] == want
    forgetful = PieceEncoder(encode.encode, remembered=20)
    batches = [ids for start in range(0, len(texts), 50) for ids in forgetful(texts[start : start + 50])]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in batches] == want


def test_round_trip_returns_every_text(odd_documents, no_documents):
    content = bpe.rank_file()
    rows = bpe.decode(bpe.encode(odd_documents, content), content).collect()
    want = [(r.doc_id, (r.text or "").encode()) for r in odd_documents.collect()]
    assert sorted((r.doc_id or 0, bytes(r.decoded)) for r in rows) == sorted((k or 0, t) for k, t in want)
    assert bpe.round_trip(no_documents, content).count() == 0


def test_huffman_codes_are_limited_and_decode_from_checkpoints():
    ids = np.minimum(np.random.default_rng(0).zipf(1.2, 20_000), 3000)
    lengths = huffman.code_lengths(np.bincount(ids), 12)
    assert lengths.max() <= 12 and sum(2.0 ** -int(n) for n in lengths if n) <= 1
    code = huffman.build(lengths)
    packed, starts = huffman.encode(ids, code)
    runs = np.array([100] * 200)
    assert (huffman.decode(packed, starts[::100], runs, code) == ids).all()
    assert huffman.code_lengths(np.array([0, 7])).tolist() == [0, 1]


def test_token_files_hold_the_documents_in_key_order(odd_documents, no_documents, spark):
    content = token_files.tokenizer_file()
    tokenizer = Tokenizer.from_buffer(content)
    rows = token_files.read(spark, token_files.write(odd_documents, content)).collect()
    start = 0
    texts = {(r.doc_id or 0): r.text or "" for r in odd_documents.collect()}
    for row in sorted(rows, key=lambda r: r.start):
        ids = np.array([*tokenizer.encode(texts[row.key or 0], add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert [r.key or 0 for r in sorted(rows, key=lambda r: r.start)] == sorted(r.key or 0 for r in rows)
    assert token_files.read(spark, token_files.write(no_documents, content)).count() == 0


def test_word_probabilities_sum_to_one_and_beat_counts(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choice(["th", "er", "an", "on"]) for _ in range(rng.randint(1, 4))) for _ in range(150)]
    text = lambda: " ".join(vocabulary[min(149, int(rng.paretovariate(0.8)))] for _ in range(40))
    docs = spark.createDataFrame([(i, text()) for i in range(120)], "doc_id long, text string")
    model = pitman_yor.train(docs.where("doc_id < 60").select("text"))
    total = sum(10**r.score for r in model.words.collect()) + 10**model.unseen_score
    assert abs(total - 1) < 1e-6
    held_out = pitman_yor.score(docs.where("doc_id >= 60"), model).toPandas()
    assert held_out["score"].sum() > held_out["base_score"].sum()


def test_words_are_scored_given_the_word_before(spark):
    """The texts are made up: each word is mostly followed by the next of a ring."""
    rng = random.Random(4)
    ring = ["red", "old", "sun", "sea", "fog", "owl", "ice", "elm"]

    def text():
        at = rng.randrange(8)
        return " ".join(ring[(at := at + (1 if rng.random() < 0.9 else 3)) % 8] for _ in range(30))

    model = pitman_yor.train(spark.createDataFrame([(text(),) for _ in range(60)], "text string"))
    fluent = " ".join(ring * 3)
    salad = " ".join(ring[::-1] * 3)
    docs = spark.createDataFrame([(0, fluent), (1, salad)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in pitman_yor.score(docs, model).collect()}
    assert got[0] > got[1] + 10
    alone = {r.word: (r.score, r.backoff) for r in model.words.collect()}
    gains = {r.pair: r.gain for r in model.pairs.collect()}

    def probability(before, word):
        key = int(pitman_yor._pair_keys(*(pitman_yor._hashes([w.encode()])[1] for w in (before, word)))[0])
        return 10 ** (alone[word.encode()][0] + alone[before.encode()][1] + gains.get(key, 0.0))

    total = sum(probability("red", w) for w in [*ring, ""]) + 10 ** (model.unseen_score + alone[b"red"][1])
    assert abs(total - 1) < 1e-6


def test_scores_of_odd_rows(odd_documents, no_documents):
    model = pitman_yor.train(odd_documents.select("text"))
    rows = pitman_yor.score(odd_documents, model).collect()
    assert len(rows) == 10 and all(r.n_known == r.n_tokens and r.score < 0 for r in rows)
    assert [r.n_tokens for r in rows if r.doc_id == 3] == [1]
    empty = pitman_yor.train(no_documents.select("text"))
    assert all(r.n_known == 0 for r in pitman_yor.score(odd_documents, empty).collect())
    assert pitman_yor.score(no_documents, model).count() == 0
