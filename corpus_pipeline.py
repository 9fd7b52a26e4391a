"""The corpus pipeline: documents judged, deduplicated, mixed and tokenized.

``STAGES`` lists the stages in order. Each function takes the session, the
documents that the stage before has kept, and the data folder; ``run`` writes
every stage's result to the shared checkpoint folder and reads it back for the
next. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import jobs
from starmart.storage import save

STAGES = [
    ("quality rules", jobs.keep_good_documents),
    ("exact dedup", jobs.drop_exact_copies),
    ("near dedup", jobs.drop_near_copies),
    ("source mixing", jobs.mix_sources),
    ("tokenizing", jobs.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenized corpus made from the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs
