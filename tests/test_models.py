"""Learning jobs: exact PageRank, sound recommendations, churn model quality."""

import os
import re

import numpy as np
from starmart.operators import graph


def test_pagerank_shuffles_no_links_in_a_round(spark, monkeypatch):
    edges = spark.range(60).selectExpr("id % 20 AS src_n", "id * 7 % 19 AS dst_n", "1.0D AS weight").distinct()
    plans, save = [], graph.save

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return save(df)

    monkeypatch.setattr(graph, "save", noted)
    monkeypatch.setattr(graph, "EDGES_PER_PARTITION", 20)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranks = graph.pagerank(edges, ["n"], "weight").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(ranks) == 20 and abs(sum(r["rank"] for r in ranks) - 1) < 1e-9
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*_block", plans[-1])) == 1
