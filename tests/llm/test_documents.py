"""Quality rules, exact and near duplicates, mixing and sharding of documents."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest

from starmart.llm import jobs, mixing, quality_rules, sharding, simhash
from starmart.llm.digest_index import DigestIndex, drop_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAN = mixing.Plan({"lang": "lang", "source": "source"}, {"en": 3.0}, share=0.5, max_epochs=2)


def made_up_texts(n=300):
    """Random short texts over few words, so that windows, lines and copies repeat."""
    rng = random.Random(5)
    texts = []
    for _ in range(n):
        part = [rng.choice(["the", "of", "cat", "a#b", "é", "\n", "Dog"]) for _ in range(rng.randint(0, 12))]
        texts.append(" ".join(part * rng.randint(1, 4) + [rng.choice(["x", "y"]) for _ in range(rng.randint(0, 9))]))
    return texts


def counts(text):
    """The counts of a text by definition."""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts_match_their_definition(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality_rules.quality_report(docs).collect():
        assert tuple(row)[1:6] == counts(texts[row.doc_id])
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        assert not (row.base_failed and row.kept)


def test_quality_rules_keep_prose_and_drop_junk(odd_documents, no_documents):
    kept = quality_rules.keep_good(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 8]
    assert quality_rules.quality_report(no_documents).count() == 0


def test_index_keeps_largest_key_of_equal_texts(odd_documents, spark):
    index = DigestIndex.new(spark, 4)
    rows = index.add(odd_documents).collect()
    assert len(rows) == 10 and sum(r.kept for r in rows) == 7
    empty = [r for r in rows if r.doc_id in (3, 4)]
    assert {(r.keep_id, r.group_size, r.text_sha256) for r in empty} == {(4, 2, hashlib.sha256(b"").hexdigest())}
    assert [r.keep_id for r in rows if r.doc_id == 1] == [2]
    again = index.add(odd_documents).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_index_rejects_texts_of_earlier_batches(spark):
    index = DigestIndex.new(spark, 4)
    batch = lambda *rows: spark.createDataFrame(list(rows), "doc_id long, text string")
    index.add(batch((1, "a"), (2, "b")))
    later = {r.doc_id: (r.keep_id, r.kept) for r in index.add(batch((3, "A"), (4, "c"))).collect()}
    assert later == {3: (1, False), 4: (4, True)}


def test_every_batch_is_joined_with_the_index(odd_documents, spark):
    def plan_of_new(index):
        return index.unknown(spark.table(index.name))._jdf.queryExecution().executedPlan().toString()

    with DigestIndex.temporary(spark, 4) as index:
        rows = index.add(odd_documents)
        assert "SortMergeJoin" in plan_of_new(index) and "LeftAnti" in plan_of_new(index)
        assert index.unknown(spark.table(index.name)).isEmpty()
    assert not spark.catalog.tableExists(index.name)
    assert rows.count() == 10


def test_copies_are_dropped_with_columns_unchanged(odd_documents, no_documents, spark):
    kept = drop_copies(odd_documents, DigestIndex.new(spark, 4))
    assert kept.columns == odd_documents.columns and kept.count() == 7
    assert drop_copies(no_documents, DigestIndex.new(spark, 4)).count() == 0


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_their_definition():
    for text in [*made_up_texts(100), None, "word " * 3000]:
        assert simhash.fingerprint(simhash.shingle_hashes(text)) == plain_fingerprint(text)


def test_near_links_join_all_fingerprints_within_four_bits(spark):
    rng = random.Random(3)
    prints = {0}
    for _ in range(40):  # chains of fingerprints that differ in one to six bits
        at = rng.getrandbits(64)
        for _ in range(6):
            prints.add(at)
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                at ^= 1 << bit
    prints = sorted(prints)
    group = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 4 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {p: new if g == old else g for p, g in group.items()}
    table = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
    found = {p: p for p in prints}
    for a, b in sorted({tuple(sorted((r.a % 2**64, r.b % 2**64))) for r in simhash.near_links(table).collect()}):
        assert (a ^ b).bit_count() <= 4
        old, new = max(found[a], found[b]), min(found[a], found[b])
        found = {p: new if g == old else g for p, g in found.items()}
    assert found == group


def test_crowded_prefixes_are_split_without_losing_links(spark):
    rng = random.Random(5)
    prints = {sum(1 << b for b in rng.sample(range(40), rng.randint(0, 5))) for _ in range(400)}
    table = spark.createDataFrame([(p,) for p in sorted(prints)], "fingerprint long")
    parts = simhash.by_prefix(table, most=20_000).toPandas()
    sizes = [
        len(simhash._values(part["fingerprint"].to_numpy().view(np.uint64), int(prefix) % 2**64, 64 - int(bits), 2)[0])
        for (prefix, bits), part in parts.groupby(["prefix", "bits"])
    ]
    assert max(sizes) <= 20_000 and sum(sizes) == 2081 * len(prints)

    def groups(links):
        found = {p: p for p in prints}
        for a, b in links:
            old, new = max(found[a], found[b]), min(found[a], found[b])
            found = {p: new if g == old else g for p, g in found.items()}
        return found

    pairs = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    assert groups(map(tuple, simhash.near_links(table, most=20_000).collect())) == groups(pairs)


def test_one_document_of_each_near_group_stays(odd_documents, no_documents):
    groups = {r.doc_id: r for r in simhash.near_duplicates(odd_documents).collect()}
    assert groups[1].component_id == groups[2].component_id == 1
    assert groups[3].fingerprint == "0" * 16 and groups[3].component_id == groups[5].component_id == 3
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert kept.count() == len({r.component_id for r in groups.values()})
    assert simhash.near_duplicates(no_documents).count() == 0


def test_shortages_go_to_siblings_before_ancestors(spark):
    rows = [("a", "x", 10.0, 1.0, 60.0), ("a", "y", 100.0, 1.0, 60.0), ("a", "z", 100.0, 2.0, 60.0)]
    table = spark.createDataFrame(rows, "parent string, branch string, room double, weight double, parent_budget double")
    shares = {r.branch: round(r.budget, 6) for r in mixing.share_out(table).collect()}
    assert shares == {"x": 10.0, "y": 16.666667, "z": 33.333333}


def test_mix_meets_weights_and_budget(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "en" if i % 2 else "de", f"s{i % 4}") for i in range(400)], "doc_id long, text string, lang string, source string")
    taken = mixing.mix(docs, PLAN).groupBy("lang").sum("n_tokens").collect()
    assert {r[0]: r[1] for r in taken} == {"en": 1500, "de": 500}
    assert sorted(r.doc_id for r in mixing.mixed_documents(docs, PLAN).collect()) == sorted(r.doc_id for r in mixing.mix(docs, PLAN).collect())


def test_sources_that_meet_their_targets_stay_whole(spark):
    rows = [(i, "a few words", "en", "src0" if i < 30 else "src1") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sorted(r.doc_id for r in jobs.mix_sources(spark, docs, "").collect()) == list(range(100))


def test_mix_of_odd_rows(odd_documents, no_documents):
    mixed = mixing.mixed_documents(odd_documents, PLAN)
    assert mixed.columns == odd_documents.columns and mixed.count() == mixing.mix(odd_documents, PLAN).count()
    assert mixing.mix(no_documents, PLAN).count() == 0


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(3000).withColumnRenamed("id", "key")
    placed = keys.select(sharding.shard_of(keys.key, [1, 1, 2]).alias("old"), sharding.shard_of(keys.key, [1, 1, 2, 1]).alias("new")).collect()
    assert all(r.new in (r.old, 3) for r in placed)
    sizes = Counter(r.old for r in placed)
    assert abs(sizes[2] - 1500) < 150 and abs(sizes[0] - 750) < 120


def test_slots_are_gapless(odd_documents, no_documents):
    rows, shard = sharding.write_shards(odd_documents, [1.0] * 3)
    assert shard != "shard" and rows.count() == 10
    slots = {}
    for row in sharding.with_slots(rows.select("doc_id", rows[shard].alias("shard"))).collect():
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.write_shards(no_documents, [1.0])[0].count() == 0
