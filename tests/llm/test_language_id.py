"""Language identification against a model worked out with dictionaries, and on held-out texts."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import language_id

SHIFT = language_id.BITS


def model_by_hand(texts):
    """P(symbol | context) of an interpolated Kneser-Ney model, written down from its definition."""
    occurrences = [Counter() for _ in range(5)]
    for text in texts:
        for word in re.findall("[a-z]+", text.lower()):
            padded = "___" + word + "_"
            for end in range(4, len(padded) + 1):
                for order in range(1, 5):
                    occurrences[order][padded[end - order : end]] += 1
    counts = {4: occurrences[4]}
    for order in (3, 2, 1):
        before = defaultdict(set)
        for gram in occurrences[order + 1]:
            before[gram[1:]].add(gram[0])
        counts[order] = {g: occurrences[order][g] if order > 1 and g[0] == "_" else len(s) for g, s in before.items()}

    def probability(gram):
        if not gram:
            return 1 / language_id.SYMBOLS
        level = counts[len(gram)]
        once, twice = (sum(n == k for n in level.values()) for k in (1, 2))
        discount = (once + 1) / (once + 2 * twice + 2)
        after = [n for g, n in level.items() if g[:-1] == gram[:-1]]
        lower = probability(gram[1:])
        if not after:
            return lower
        own = level.get(gram)
        return ((own - discount if own else 0) + discount * len(after) * lower) / sum(after)

    return probability


def key(gram):
    value = 0
    for letter in gram:
        value = value << SHIFT | (0 if letter == "_" else 1 + ord(letter) % (language_id.SYMBOLS - 1))
    return value


def test_probabilities_equal_the_definition_and_sum_to_one(spark):
    texts = ["Banana bandana, cabana!", "a band began", "an ant; a bee", "bee been"]
    top = language_id._counts(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string"), "text", "lang")
    levels = language_id._fit(top, ["en"], 1_000_000).levels[0]
    expected = model_by_hand(texts)
    grams = ["___b", "__ba", "_ban", "bana", "ana_", "anan", "zzzz", "_bez", "een_", "__a_"]
    got = language_id.probabilities(levels, np.array([key(g) for g in grams]))
    assert got == pytest.approx([expected(g) for g in grams])
    for context in ("___", "_ba", "ana", "xyz"):
        after = (key(context) << SHIFT) + np.arange(language_id.SYMBOLS)
        assert language_id.probabilities(levels, after).sum() == pytest.approx(1)


def test_rare_grams_leave_their_weight_to_shorter_contexts(spark):
    texts = [("the cat sat on the mat and the rat ran", "en")] * 3 + [("zig zag", "en")]
    top = language_id._counts(spark.createDataFrame(texts, "text string, lang string"), "text", "lang")
    levels = language_id._fit(top, ["en"], 40).levels[0]
    assert max(len(level.grams) for level in levels) <= 10
    for context in ("___", "_th", "zag"):
        after = (key(context) << SHIFT) + np.arange(language_id.SYMBOLS)
        assert language_id.probabilities(levels, after).sum() == pytest.approx(1)


def test_a_text_costs_the_same_in_any_batch():
    texts = ["One two", None, "", "... 12", "x", " lead", "trail! "]
    keys, counts = language_id.grams(texts)
    alone = [language_id.grams([t]) for t in texts]
    assert counts.tolist() == [len(k) for k, _ in alone]
    assert keys.tolist() == [k for found, _ in alone for k in found.tolist()]


def test_held_out_texts_are_recognised(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    right = [r.lang_pred == r.lang for r in found]
    assert sum(right) >= 0.98 * len(right)
    assert all(0 <= r.score <= 1 for r in found)
    assert sum(r.accepted for r in found) >= 0.95 * len(found)
    # Made-up letters of no language.
    strange = spark.createDataFrame([(1, "qxzj wvkq xxqz jjzq " * 20)], "doc_id long, text string")
    assert not language_id.identify(strange, model).first().accepted


def test_odd_rows_and_empty_tables(spark, odd_documents, no_documents):
    model = language_id.train(odd_documents)
    assert model.languages == ["en", "fr"]  # the German texts have no letters
    found = [(r.doc_id, r.lang_pred) for r in language_id.identify(odd_documents, model).collect()]
    assert len(found) == 10 and {d for d, name in found if name == "und"} == {3, 4, 5}
    assert (None, "fr") in found
    nothing = language_id.train(no_documents)
    assert {r.lang_pred for r in language_id.identify(odd_documents, nothing).collect()} == {"und"}
    assert language_id.identify(no_documents, model).count() == 0
    assert nothing.languages == []
