"""Groups of linked rows: connected components, and links found through shared bucket keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.llm.storage import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour (or at the node)."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them; edges run from larger to smaller."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Alternating large-star and small-star over edges (u, v) of integer nodes.

    Returns (node, component) for every node that has a link to another one; component is the smallest
    node that can be reached.  Self links, repeated links and null ends change nothing.  The rounds end
    when neither step changes an edge, after about log(nodes) rounds.
    """
    now = saved(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
        "components",
    )
    mark = None
    while True:
        row = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(row) == mark or not row[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                now.select("v", "v").distinct()
            )
        mark = tuple(row)
        now = saved(_small_star(_large_star(now)), "components")


def _trials(rows: DataFrame, turn: int) -> DataFrame:
    """Pair each ``trying`` row of a bucket with one of its ``leading`` rows, drawn anew for each bucket and turn."""
    leaders = rows.where("leading").groupBy("key").agg(F.min_by("id", F.xxhash64("id", "key", F.lit(turn))).alias("leader"))
    return (
        rows.where("trying").join(leaders, "key").where("id <> leader")
        .select(F.col("id").alias("u"), F.col("leader").alias("v")).distinct()
    )


def _unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of buckets that still hold several groups; those of a bucket's largest group are its leading ones."""
    labelled = members.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("label")
    )
    sizes = labelled.groupBy("key", "label").agg(F.count("*").alias("size"))
    main = sizes.groupBy("key").agg(F.max(F.struct("size", "label")).alias("main"), F.count("*").alias("labels"))
    leading = F.col("label") == F.col("main.label")
    return labelled.join(main.where("labels > 1"), "key").select(
        "key", "id", "label", leading.alias("leading"), (~leading).alias("trying")
    )


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The rows (key, id) of buckets with more than one row."""
    shared = saved(buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "bucket-keys")
    return saved(buckets.join(shared, "key"), "buckets")


def different_buckets(members: DataFrame) -> DataFrame:
    """The rows (key, id) of ``members`` without the buckets that hold just the same ids as another one.

    A passage that many texts have gives a bucket for each of its parts; one of them tells as much as all.
    """
    ids = [F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"ids_{i}") for i in range(2)]
    sets = members.groupBy("key").agg(F.count("*").alias("n"), *ids)
    keys = saved(sets.groupBy("n", "ids_0", "ids_1").agg(F.min("key").alias("key")).select("key"), "bucket-keys")
    return saved(members.join(keys, "key"), "buckets")


def bucket_components(
    members: DataFrame,
    likeness: Callable[[DataFrame], DataFrame],
    confirm: Callable[[DataFrame], DataFrame],
    rest: Callable[[DataFrame], DataFrame] | None = None,
    turns: int = 1,
    tries: int = 3,
) -> DataFrame:
    """Components of the links among rows (key, id) of ``shared_buckets``.

    The work grows with the rows, not with the pairs in a bucket.  In each turn, a row meets one other row of each of its
    buckets, ``likeness`` gives these pairs (u, v) a score and may drop some, and ``confirm`` checks those of each
    row's ``tries`` best scores.  That joins nearly all of a large group.  Later turns try only rows outside
    the largest group of their bucket.  ``rest`` then gets the rows (id, label, outside) of buckets that still hold
    several groups, ``label`` being the group, and returns the links that are left between them.

    Returns (node, component) for the linked ids; component is the smallest id.
    """
    rows = members.select("key", "id", F.lit(True).alias("leading"), F.lit(True).alias("trying"))
    links = None
    for turn in range(turns):
        scored = likeness(_trials(rows, turn)).groupBy("u").agg(F.collect_set(F.struct("score", "v")).alias("met"))
        best = scored.select("u", F.explode(F.slice(F.sort_array("met", asc=False), 1, tries)).alias("met")).select("u", "met.v")
        found = confirm(saved(best, "pairs"))
        links = saved(found if links is None else links.union(found), "links")
        groups = connected_components(links)
        if rest or turn + 1 < turns:
            rows = saved(_unsettled(members, groups), "unsettled")
    if rest is None:
        return groups
    return connected_components(links.union(rest(rows.groupBy("id", "label").agg(F.max("trying").alias("outside")))))
