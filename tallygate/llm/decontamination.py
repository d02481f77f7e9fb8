"""Benchmark decontamination with spaced seeds, so that a passage with replaced words is still found."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.llm.text import let, words

# Of each run of words, the positions marked 1 are hashed; a replaced word at a 0 does no harm.
MASKS = ("11101011", "1100101101")
BROADCAST_SEEDS = 1_000_000


def _tokens(text: Column) -> Column:
    return F.transform(words(F.lower(text)), lambda w: F.xxhash64(w))


def _seeds(texts: DataFrame, key: str, short: list[int], whole: bool = False) -> DataFrame:
    """(key, at, seed): for every word position ``at``, the hash of the marked words under each mask.

    For each length in ``short`` there is one more mask that marks that many words; with ``whole`` set, it serves only
    texts of exactly that length.  The hashes are made inside the row and spread afterwards, so no row carries the text along.
    """

    masks = [*MASKS, *("1" * n for n in short)]

    def under(number: int, t: Column) -> Column:
        marked = [i for i, bit in enumerate(masks[number]) if bit == "1"]
        last = F.size(t) - len(masks[number])
        if whole and number >= len(MASKS):
            last = F.when(last == 0, 0).otherwise(-1)
        seed = lambda i: F.struct(
            i.alias("at"), F.xxhash64(F.lit(number), *[F.get(t, i + k) for k in marked]).alias("seed")
        )
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), seed)).otherwise(F.array())

    all_seeds = lambda t: F.concat(*[under(number, t) for number in range(len(masks))])
    return texts.select(key, F.inline_outer(let(_tokens(F.col("text")), all_seeds)))


def _best_window(same: Column, size: Column) -> Column:
    """The most equal words in any ``size`` consecutive places of a 0/1 array."""
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, x: a + x)
    return F.array_max(F.transform(F.sequence(F.lit(1), F.size(same) - size + 1), lambda i: total(F.slice(same, i, size))))


def benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, match_percent: int = 80
) -> DataFrame:
    """Find documents that contain a passage of a benchmark item, even with some words replaced.

    Texts are lower-cased and split at ASCII white space.  Every word position of every document is hashed
    under each mask and joined with the hashes of the items.  Around a hit, the two texts are laid side by
    side; the pair counts if, in some ``window`` consecutive words (the whole item if it is shorter), at
    least ``match_percent`` percent are equal.

    The seeds of the benchmark are broadcast if they number at most ``BROADCAST_SEEDS``, and joined by
    a shuffle otherwise.  Items shorter than the shortest mask (8 words) are found only where all their words stand in
    a row.  Items and documents without words, null texts and null ids are never found.  Items with equal texts are
    searched once and reported each; repeated rows of either table change nothing.
    Returns one row per (doc_id, item_id): n_equal, the most equal words in a window, and first_word, the
    place in the document (from 0) where the compared stretch starts.
    """
    named = benchmark.where("item_id IS NOT NULL").select("item_id", "text")
    items = named.groupBy("text").agg(F.min("item_id").alias("item_id"))
    alike = named.distinct().join(items.withColumnRenamed("item_id", "searched"), "text").select("searched", "item_id")
    length = F.size(words(F.col("text")))
    short = items.select(length.alias("n")).where(f"n BETWEEN 1 AND {min(map(len, MASKS)) - 1}").distinct()
    lengths = sorted(r.n for r in short.collect())
    seeds = _seeds(items, "item_id", lengths, whole=True).withColumnRenamed("at", "item_at")
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    hits = _seeds(texts, "doc_id", lengths).join(seeds, "seed")
    # Hits at one distance between the two texts show the same overlap: keep the first and the last.
    overlaps = hits.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )

    reach = window + max(map(len, MASKS))
    start = F.greatest(F.col("first") - window, F.lit(0), F.col("shift"))
    stretch = F.col("last") - start + reach
    sides = overlaps.join(texts, "doc_id").join(items.select("item_id", F.col("text").alias("item")), "item_id")
    same = F.zip_with(
        F.slice(_tokens(F.col("text")), start + 1, stretch),
        F.slice(_tokens(F.col("item")), start - F.col("shift") + 1, stretch),
        lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"),
    )
    size = F.least(F.size(words(F.col("item"))), F.lit(window))
    scored = sides.select(
        "doc_id", "item_id", start.alias("first_word"), size.alias("size"),
        let(same, lambda s: F.when(F.size(s) >= size, _best_window(s, size))).alias("n_equal"),
    )
    return (
        scored.where(f"100 * n_equal >= {match_percent} * size").withColumnRenamed("item_id", "searched").join(alike, "searched")
        .groupBy("doc_id", "item_id").agg(F.max("n_equal").alias("n_equal"), F.min("first_word").alias("first_word"))
    )
