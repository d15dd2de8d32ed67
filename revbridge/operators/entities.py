"""Entity resolution helpers: duplicate names, loose references, linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revbridge.functions.text import normalize_name, trim_lower
from revbridge.session import ensure_checkpoint_dir


def duplicate_account_names(accounts: DataFrame) -> DataFrame:
    """Normalised company names held by two or more distinct account ids.

    Names are reduced to distinct (id, name) pairs before normalising, so row
    repeats cost nothing and cannot change the result.
    """
    pairs = accounts.where(F.col("account_name").isNotNull()).select("account_id", "account_name").distinct()
    norm = pairs.select("account_id", "account_name", normalize_name(F.col("account_name")).alias("normalized_name"))
    return (
        norm.where(F.col("normalized_name") != "")
        .groupBy("normalized_name")
        .agg(
            F.count_distinct("account_id").alias("accounts"),
            F.count_distinct("account_name").alias("spellings"),
        )
        .where(F.col("accounts") >= 2)
    )


def normalized_matches(opportunities: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Subscriptions whose deal reference matches only after trimming and lower-casing.

    Exact matches are removed with an anti-join first; the rest are joined on
    the normalised key.  Both joins are equi-joins on nearly unique keys.
    """
    deals = opportunities.select("opportunity_id").distinct()
    refs = subscriptions.where(F.col("crm_opportunity_id").isNotNull()).select(
        "subscription_id", "crm_opportunity_id"
    )
    loose = refs.join(deals, refs["crm_opportunity_id"] == deals["opportunity_id"], "left_anti")
    keyed_deals = deals.select("opportunity_id", trim_lower(F.col("opportunity_id")).alias("k"))
    keyed_refs = loose.select("subscription_id", "crm_opportunity_id", trim_lower(F.col("crm_opportunity_id")).alias("k"))
    return (
        keyed_refs.join(keyed_deals, "k")
        .select("subscription_id", "crm_opportunity_id", "opportunity_id")
        .distinct()
    )


def account_links(opportunities: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Undirected links between a deal's account and a different billing account."""
    o = opportunities.select("opportunity_id", F.col("account_id").alias("deal_account"))
    s = subscriptions.select("crm_opportunity_id", F.col("account_id").alias("bill_account"))
    pairs = s.join(o, s["crm_opportunity_id"] == o["opportunity_id"]).where(
        F.col("deal_account").isNotNull()
        & F.col("bill_account").isNotNull()
        & (F.col("deal_account") != F.col("bill_account"))
    )
    return pairs.select(
        F.least("deal_account", "bill_account").alias("a"), F.greatest("deal_account", "bill_account").alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest id of its component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) with
    the edge list as the only state: each round is a join-free aggregate plus
    an explode, and converges in O(log^2 n) rounds.  High-degree nodes are
    handled by partial aggregation, never collected into one task.  Every
    round's edges are checkpointed to the shared folder, which cuts lineage
    and lets a lost executor recompute one round only.  Returns ``node, label``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).where(F.col("u") != F.col("v"))
    e = e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct().checkpoint(eager=True)
    while True:
        large = _large_star(e).checkpoint(eager=True)
        small = _small_star(large).checkpoint(eager=True)
        if _same_edges(small, e):
            break
        e = small
    labels = e.select(F.col("v").alias("node"), F.col("u").alias("label"))
    roots = e.select(F.col("u").alias("node"), F.col("u").alias("label"))
    return labels.unionByName(roots).groupBy("node").agg(F.min("label").alias("label"))


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbourhood id."""
    nb = _both_ways(e)
    m = nb.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        nb.where(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.col("v").alias("x"), F.col("m").alias("y"))
        .where(F.col("x") != F.col("y"))
        .select(F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Link every node's smaller-or-equal neighbours (and itself) to its smallest one."""
    down = e.select(F.col("v").alias("u"), F.col("u").alias("v"))
    m = down.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = down.join(m, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    selfs = m.select(F.col("u").alias("x"), F.col("m").alias("y"))
    return (
        linked.unionByName(selfs)
        .where(F.col("x") != F.col("y"))
        .select(F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v"))
        .distinct()
    )


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def account_link_groups(opportunities: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Account ids linked through cross-account billing, grouped into components.

    ``group_id`` is the smallest id of the group; only groups of two or more
    ids exist, since every node comes from a link.  Group sizes are counted by
    an aggregate, so a giant group costs one partial count per partition.
    """
    labels = connected_components(account_links(opportunities, subscriptions))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("account_id"), F.col("label").alias("group_id"), "group_size"
    )
