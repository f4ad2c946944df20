"""Iterative graph algorithms on edge DataFrames.

Both algorithms keep one row per vertex and one per edge, exchange messages
with joins and aggregates, and cut the lineage with reliable checkpoints in
the session's shared checkpoint folder (never a local one), so a lost
executor only recomputes the current round.

* ``pagerank``: weighted PageRank with dangling-mass redistribution.
* ``connected_components``: minimum-label propagation over a bipartite
  graph of members and groups, so a group's members are linked through the
  group and no pair of members is ever emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-11,
    max_iter: int = 1000,
    rounds_per_job: int = 10,
) -> DataFrame:
    """Ranks of ``vertices(id)`` under weighted ``edges(src, dst, weight)``.

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u) * w(u,v) / out(u)
    + sum over vertices without out-edges of rank(u) / N); ranks sum to 1.

    With uniform teleport and uniform redistribution of dangling mass, this
    vector is the normalized solution of the sparse linear system
    x = (1-d)/N + d * P^T x, in which dangling vertices simply send nothing
    (Del Corso, Gulli and Romani, "Fast PageRank computation via a sparse
    linear system", 2005).  The Jacobi iteration for x reads the previous
    vector once per round, so ``rounds_per_job`` rounds chain into one plan
    before a reliable checkpoint cuts the lineage.  It stops when the L1
    change of a round, relative to the vector's mass, falls below ``tol``.

    The slowest part of the error is a common factor of all ranks.  It is taken out
    between jobs, by the factor that balances the sum of both sides of the system.
    Should a change ever shrink less than plain rounds guarantee, only those follow.
    """
    spark = vertices.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = vertices.count()
    # Static inputs are hash-partitioned once on the vertex id and stay so
    # through their checkpoints; each round shuffles only the contributions.
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    norm = (
        edges.join(out_w, "src")
        .select(F.col("src").alias("id"), "dst", (F.col("weight") / F.col("_out")).alias("_p"))
        .repartition(parts, "id")
        .checkpoint()
    )
    ids = vertices.select("id").repartition(parts, "id").checkpoint()
    teleport = (1 - damping) / n

    # ``x`` holds only vertices with incoming edges; any other vertex has the
    # teleport value.  The edge table is partitioned by source and ``x`` by
    # id (it comes out of an aggregate on id), so a round has one shuffle.
    def step(x: DataFrame) -> DataFrame:
        src_x = F.coalesce(F.col("x"), F.lit(teleport))
        return (
            norm.join(x, "id", "left")
            .groupBy(F.col("dst").alias("id"))
            .agg((F.lit(teleport) + F.lit(damping) * F.sum(src_x * F.col("_p"))).alias("x"))
        )

    x = norm.select(F.col("dst").alias("id")).distinct().select("id", F.lit(1.0 / n).alias("x")).checkpoint()
    sources = norm.select("id").distinct().join(x.select("id"), "id", "left_anti").count()
    constant = teleport * (x.count() + damping * sources)
    done_rounds, expected, balanced = 0, None, True
    while done_rounds < max_iter:
        k = min(rounds_per_job, max_iter - done_rounds)
        prev = x
        for _ in range(k - 1):
            prev = step(prev)
        last = step(prev)
        both = last.join(prev.withColumnRenamed("x", "_prev"), "id", "left").checkpoint()
        done_rounds += k
        change, mass, before = both.agg(F.sum(F.abs(F.col("x") - F.col("_prev"))), F.sum("x"), F.sum("_prev")).first()
        x = both.select("id", "x")
        if change is None or change < tol * (mass or 1.0):
            break
        balanced = balanced and (expected is None or change <= expected)
        expected = change * damping**rounds_per_job
        if balanced:
            x = both.select("id", (F.col("_prev") * (constant / (before - mass + constant))).alias("x"))
    else:
        raise RuntimeError(f"ranks still changed after {max_iter} rounds; raise max_iter or tol")
    full = ids.join(x, "id", "left").select("id", F.coalesce(F.col("x"), F.lit(teleport)).alias("x"))
    total = full.agg(F.sum("x")).first()[0]
    return full.select("id", (F.col("x") / F.lit(total)).alias("rank"))


def connected_components(memberships: DataFrame, rounds_per_job: int = 5) -> DataFrame:
    """Components of members linked through shared groups.

    ``memberships(member, grp)`` lists which groups each member belongs to.
    Every member starts labelled by itself; each round a group takes the
    smallest label of its members and each member the smallest label of its
    groups (which includes its own), until no label changes.  Rounds chain
    ``rounds_per_job`` deep between checkpoints; the links are kept
    hash-partitioned both by member and by group so only labels move.
    Returns (member, component) where the component is the smallest member.
    """
    spark = memberships.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = memberships.select("member", "grp").distinct()
    by_member = links.repartition(parts, "member").checkpoint()
    by_group = links.repartition(parts, "grp").checkpoint()

    def step(labels: DataFrame) -> DataFrame:
        group_label = by_member.join(labels, "member").groupBy("grp").agg(F.min("label").alias("_gl"))
        return by_group.join(group_label, "grp").groupBy("member").agg(F.min("_gl").alias("label"))

    labels = by_member.select("member").distinct().select("member", F.col("member").alias("label")).checkpoint()
    while True:
        prev = labels
        for _ in range(rounds_per_job - 1):
            prev = step(prev)
        last = step(prev)
        labels = (
            last.join(prev.withColumnRenamed("label", "_prev"), "member")
            .select("member", "label", (F.col("label") != F.col("_prev")).alias("_changed"))
            .checkpoint()
        )
        changed = labels.where("_changed").limit(1).count()
        labels = labels.select("member", "label")
        if changed == 0:
            break
    return labels.select("member", F.col("label").alias("component"))
