"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    bpe,
    collocations,
    filter_audit,
    host_trust,
    language_id,
    mixing,
    pitman_yor,
    quality_rules,
    sharding,
    simhash,
    site_templates,
    token_files,
)
from starmart.llm.digest_index import DigestIndex, drop_copies

#: The open crawl and the curated sources share the corpus; English leads in both.
MIX = mixing.Plan(
    levels={
        "domain": "CASE WHEN source = 'src0' THEN 'crawl' ELSE 'curated' END",
        "lang": "lang",
        "source": "source",
    },
    weights={"crawl": 0.3, "curated": 0.7, "crawl/en": 2.0, "curated/en": 2.0},
    share=1.0,
    max_epochs=4,
    seed=2018,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.quality_report(_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    with DigestIndex.temporary(spark) as index:
        return index.add(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents and epochs that bring the sources to their target weights."""
    return mixing.mix(_table(spark, folder, "documents"), MIX)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document."""
    return bpe.round_trip(_table(spark, folder, "documents"), bpe.rank_file())


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each distinct text."""
    with DigestIndex.temporary(spark) as index:
        return drop_copies(docs, index)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the target mix, as many tokens as before; short sources repeat."""
    return mixing.mixed_documents(docs, MIX)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode(docs, bpe.rank_file())


def token_files_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Start, length and checksum of every document as read back from the corpus's token files."""
    files = token_files.write(_table(spark, folder, "documents"), token_files.tokenizer_file())
    return token_files.read(spark, files).withColumnRenamed("key", "doc_id")


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Shard, slot, size and checksum of every document in eight equal shards, and its shard of nine."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    rows, shard = sharding.write_shards(docs, [1.0] * 8)
    body = F.coalesce("text", F.lit(""))
    placed = sharding.with_slots(
        rows.select("doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"), F.col(shard).alias("shard"))
    )
    grown = sharding.shard_of(F.col("doc_id"), [1.0] * 9)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), grown.alias("grown_shard"))


#: The crawl's url rules: the longest that fits a url judges it.
URL_RULES = [
    host_trust.rule("allow", "com/"),
    host_trust.rule("block", "example.com/en/"),
    host_trust.rule("allow", "www.example.com/en/"),
    host_trust.rule("block", "net/es/"),
    host_trust.rule("block", "net/fr/"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict of every page's url."""
    return host_trust.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return site_templates.main_text(_table(spark, folder, "pages"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learnt from four fifths of them."""
    fold = lambda key: F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 1, F.lit(False))
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = pitman_yor.train(docs.where(~fold("doc_id")).select("text"))
    return pitman_yor.score(docs, model).select(
        "doc_id", fold("doc_id").alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the labels of three quarters of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language_id.identify(docs, language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def filter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes per language, in every order of the filters."""
    return filter_audit.audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of every language."""
    return collocations.mine(_table(spark, folder, "documents"))
