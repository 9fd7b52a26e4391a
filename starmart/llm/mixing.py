"""Mixing sources to target weights over a tree of domains, languages and sources.

A token budget is handed down the tree level by level: siblings share their
parent's budget by weight, and what a branch cannot fill goes to its siblings
first. Only when all of them are full does the rest return to the parent's own
siblings, because a parent never gets more than its branches can hold. Each
leaf then reads its documents in a seeded order, epoch after epoch, until its
budget is used: full epochs take every document, the last one a prefix.

Edge cases: NULL labels form a branch of their own; a weight of zero or less
shuts a branch out; a document is taken if at least half of its tokens fit
into the rest of the budget; rows that share a label path and a key are taken
together; documents without tokens come with every epoch that reaches their
place; an empty table or a budget of zero selects nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.columns import fresh_name, words
from starmart.operators.sequence import running_sum
from starmart.storage import save

#: Slices of a leaf's seeded order; a leaf's rows are ordered slice by slice.
SLICE_BITS = 12


class Plan(NamedTuple):
    """Levels from the root down, the weights of branches, and how much to take.

    ``levels`` maps a level's name to the SQL expression of its label.
    ``weights`` maps a branch, its labels joined by ``/``, to its weight among
    its siblings; a branch that is not listed weighs 1. ``share`` is the budget
    as a share of the corpus's tokens.
    """

    levels: Mapping[str, str]
    weights: Mapping[str, float]
    share: float = 1.0
    max_epochs: int = 4
    seed: int = 0


def _path(names: list[str]) -> Column:
    return F.concat_ws("/", *[F.coalesce(F.col(n), F.lit("(none)")) for n in names])


def _weight(path: Column, weights: Mapping[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for branch, w in weights.items() for x in (branch, float(w))])
    return F.coalesce(F.try_element_at(table, path), F.lit(1.0))


def share_out(branches: DataFrame) -> DataFrame:
    """Add ``budget``: each branch's part of its parent's ``parent_budget``.

    ``branches`` has parent, branch, weight and room. Branches that fill up at
    the common rate of tokens per weight get their room, the others share what
    is left by weight. The full ones are those with the least room per weight,
    so one ordered pass over the siblings finds them.
    """
    rate = F.col("room") / F.col("weight")
    in_order = Window.partitionBy("parent").orderBy("rate", "branch")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    after = in_order.rowsBetween(1, Window.unboundedFollowing)
    siblings = Window.partitionBy("parent")
    full = F.col("room_so_far") + F.col("rate") * F.col("weight_after") <= F.col("parent_budget")
    return (
        branches.withColumn("rate", rate)
        .withColumn("room_so_far", F.sum("room").over(so_far))
        .withColumn("weight_after", F.coalesce(F.sum("weight").over(after), F.lit(0.0)))
        .withColumn("full", full)
        .withColumn("left", F.col("parent_budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(siblings), F.lit(0.0)))
        .withColumn("open_weight", F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings))
        .withColumn("budget", F.when(F.col("full"), F.col("room")).otherwise(F.col("left") * F.col("weight") / F.col("open_weight")))
        .select("parent", "branch", "budget")
    )


def leaf_budgets(leaves: DataFrame, levels: list[str], plan: Plan) -> DataFrame:
    """Add ``budget`` to ``leaves``, which has the levels, ``path`` and ``tokens``."""
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    parents = None
    for depth in range(1, len(levels) + 1):
        branches = leaves.select(
            (F.lit("") if depth == 1 else _path(levels[: depth - 1])).alias("parent"),
            _path(levels[:depth]).alias("branch"),
            (F.col("tokens") * F.lit(float(plan.max_epochs))).alias("room"),
            F.forall(F.array(*[_weight(_path(levels[:d]), plan.weights) for d in range(1, len(levels) + 1)]), lambda w: w > 0).alias("open"),
        )
        grouped = branches.where("open").groupBy("parent", "branch").agg(F.sum("room").alias("room"))
        weighted = grouped.withColumn("weight", _weight(F.col("branch"), plan.weights))
        if parents is None:
            shared = share_out(weighted.withColumn("parent_budget", F.lit(plan.share * total)))
        else:
            shared = share_out(weighted.join(parents, "parent"))
        parents = save(shared.select(F.col("branch").alias("parent"), F.col("budget").alias("parent_budget")))
    return leaves.join(parents.select(F.col("parent").alias("path"), F.col("parent_budget").alias("budget")), "path")


def _place(seed: int, epoch: Column, key: Column) -> Column:
    """A row's place in the seeded order of an epoch."""
    return F.xxhash64(F.lit(seed), epoch, key)


def leaf_cuts(sizes: DataFrame, levels: list[str], plan: Plan) -> DataFrame:
    """(path, full_epochs, cut): what each leaf takes of its documents.

    ``sizes`` has the levels, path, key and tokens. ``cut`` is the place and
    key of the last document taken from the epoch after the full ones.
    """
    leaves = save(sizes.groupBy(*levels, "path").agg(F.sum("tokens").alias("tokens")))
    budgets = leaf_budgets(leaves, levels, plan).where("budget > 0 and tokens > 0")
    full = F.least(F.floor(F.col("budget") / F.col("tokens") + F.lit(1e-9)), F.lit(plan.max_epochs)).cast("int")
    budgets = save(
        budgets.select("path", full.alias("full_epochs"), (F.col("budget") - full * F.col("tokens")).alias("rest"))
    )
    placed = sizes.join(budgets, "path").select(
        "path", "key", "tokens", "rest", _place(plan.seed, F.col("full_epochs") + 1, F.col("key")).alias("place")
    )
    summed = running_sum(
        placed.where("rest > 0"), ["path"], ["place", "key"], "tokens", F.shiftright("place", 64 - SLICE_BITS), "so_far"
    )
    last = (
        summed.where(F.col("so_far") - F.col("tokens") / 2 <= F.col("rest"))
        .groupBy("path")
        .agg(F.max(F.struct("place", "key")).alias("cut"))
    )
    return save(budgets.join(last, "path", "left").select("path", "full_epochs", "cut"))


def _sized(docs: DataFrame, plan: Plan, key: str, tokens: Column) -> DataFrame:
    labels = [F.expr(expr).cast("string").alias(f"level_{i}") for i, expr in enumerate(plan.levels.values())]
    rows = docs.select(*labels, F.col(key).alias("key"), tokens.cast("long").alias("tokens"))
    return save(rows.withColumn("path", _path([f"level_{i}" for i in range(len(labels))])))


def _epochs(plan: Plan, key: Column) -> Column:
    """How many epochs take a row, given its leaf's ``full_epochs`` and ``cut``."""
    here = F.struct(_place(plan.seed, F.col("full_epochs") + 1, key).alias("place"), key.alias("key"))
    return F.col("full_epochs") + F.coalesce((here <= F.col("cut")).cast("int"), F.lit(0))


def mix(docs: DataFrame, plan: Plan, key: str = "doc_id", tokens: Column | None = None) -> DataFrame:
    """The selection: one row per document and epoch that takes it.

    Columns: the key, ``epoch`` from 1, the plan's levels and ``n_tokens``.
    ``tokens`` measures a document; by default its words are counted.
    """
    sizes = _sized(docs, plan, key, F.size(words(F.col("text"))) if tokens is None else tokens)
    cuts = leaf_cuts(sizes, [f"level_{i}" for i in range(len(plan.levels))], plan)
    taken = sizes.join(cuts, "path").withColumn("epochs", _epochs(plan, F.col("key"))).where("epochs > 0")
    return taken.select(
        F.col("key").alias(key),
        F.explode(F.sequence(F.lit(1), F.col("epochs"))).alias("epoch"),
        *[F.col(f"level_{i}").alias(name) for i, name in enumerate(plan.levels)],
        F.col("tokens").alias("n_tokens"),
    )


def mixed_documents(docs: DataFrame, plan: Plan, key: str = "doc_id", tokens: Column | None = None) -> DataFrame:
    """The selected documents with their columns as they are, once for each epoch that takes them.

    Only the leaves' cuts are joined to the documents, so texts are not shuffled.
    """
    sizes = _sized(docs, plan, key, F.size(words(F.col("text"))) if tokens is None else tokens)
    cuts = leaf_cuts(sizes, [f"level_{i}" for i in range(len(plan.levels))], plan)
    leaf = fresh_name(docs, "leaf")
    labels = [F.coalesce(F.expr(expr).cast("string"), F.lit("(none)")) for expr in plan.levels.values()]
    times = F.explode(F.sequence(F.lit(1), _epochs(plan, F.col("_key"))))
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(leaf), F.concat_ws("/", *labels).alias("path"), F.col(key).alias("_key"))
    joined = named.join(cuts, "path").where(_epochs(plan, F.col("_key")) > 0)
    return joined.select(leaf, times.alias("_epoch")).select(f"{leaf}.*")
