"""Near-duplicate documents: MinHash signatures, banding, exact confirmation, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallygate.llm import tokens
from tallygate.llm.components import bucket_components, shared_buckets
from tallygate.llm.storage import saved, settled

_SKETCH = "doc_id long, class_hi long, class_lo long, n_shingles long, bands array<long>, signature binary"


def _sets(batches: Iterator[pa.RecordBatch], size: int):
    """Per document: its id, two hashes of its word sequence, and the sorted hashes of its shingles."""
    for rows, data, offsets in tokens.slices(batches, "text"):
        data = tokens.LOWER[data]
        start, end, first = tokens.split_words(data, offsets)
        word = tokens.spans(tokens.byte_values(data), start, end)
        pair = tokens.windows(word, size)
        whole = tokens.spans(word, first[:-1], first[1:])
        check = tokens.spans(tokens.mix(word), first[:-1], first[1:])
        for i, doc_id in enumerate(rows.column(0).to_pylist()):
            a, b = first[i], first[i + 1]
            found = np.unique(pair[a : b - size + 1]) if b - a >= size else whole[i : i + 1] if b > a else pair[:0]
            yield doc_id, whole[i], check[i], found


def _arrow(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _in_batches(rows: Iterator[tuple], types: list[pa.DataType], names: list[str], n: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == n:
            yield _arrow(held, types, names)
            held = []
    if held:
        yield _arrow(held, types, names)


def minhash_sketches(documents: DataFrame, size: int, bands: int, rows: int, seed: int = 11) -> DataFrame:
    """Shingle count, band keys and signature of every document.

    Each of ``bands * rows`` hash functions ``a * x + b`` (modulo 2^32, a odd) gives the least value over the
    document's shingles; a band key hashes ``rows`` of those minima, and the signature keeps a byte of each.
    """
    draw = np.random.default_rng(seed)
    a = draw.integers(0, 1 << 32, bands * rows, dtype=np.uint32) | np.uint32(1)
    b = draw.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    step = 512

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = np.arange(bands) * rows
        number = tokens.mix(np.arange(1, bands + 1, dtype=np.uint64))

        def all_rows():
            for doc_id, whole, check, found in _sets(batches, size):
                least = np.full(bands * rows, np.iinfo(np.uint32).max, np.uint32)
                short = (found >> np.uint64(32)).astype(np.uint32)
                for at in range(0, len(short), step):
                    hashed = short[at : at + step, None] * a
                    hashed += b
                    np.minimum(least, hashed.min(axis=0), out=least)
                keys = (tokens.spans(least.astype(np.uint64), each, each + rows) ^ number).view(np.int64) if len(found) else []
                signature = (least >> np.uint32(8)).astype(np.uint8).tobytes()
                yield doc_id, int(whole.view(np.int64)), int(check.view(np.int64)), len(found), keys, signature

        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
        names = ["doc_id", "class_hi", "class_lo", "n_shingles", "bands", "signature"]
        yield from _in_batches(all_rows(), types, names, 2000)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, _SKETCH)


def shingle_sets(documents: DataFrame, size: int) -> DataFrame:
    """(doc_id, shingles): the distinct shingle hashes of each document."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((doc_id, found.view(np.int64)) for doc_id, _, _, found in _sets(batches, size))
        yield from _in_batches(rows, [pa.int64(), pa.list_(pa.int64())], ["doc_id", "shingles"], 500)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sets, "doc_id long, shingles array<long>")


@F.pandas_udf(DoubleType())
def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal positions of two signatures, which estimates the similarity of the sets."""
    left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (a, b))
    return pd.Series((left == right).mean(axis=1))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose full sets overlap by at least ``percent`` of their union."""
    u, v = (sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"set_{k}")) for k in "uv")
    size = F.size("set_u") + F.size("set_v")
    both = pairs.join(u, "u").join(v, "v").select("u", "v", size.alias("size"), F.size(F.array_intersect("set_u", "set_v")).alias("n"))
    return both.where(f"100 * n >= {percent} * (size - n)").select("u", "v")


def rare_part_pairs(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs (u, v) of different groups that can still overlap by ``percent``, found by their rarest shingles.

    ``rows`` has id, label (its group) and outside; a pair needs one row that is outside.  With the shingles of all sets in
    one order, the rarest first, the first common shingle of a pair stands so early in both sets that enough others
    can follow.  So only the first fifth or so of each set is joined, and places too late rule a pair out at once.
    Shingles that no other row has only move the places of the others.
    """
    parts = rows.join(sets.withColumnRenamed("doc_id", "id"), "id").select(
        "id", "label", "outside", F.size("shingles").alias("size"), F.explode("shingles").alias("part")
    )
    counts = parts.groupBy("part").agg(F.count("*").alias("n")).where("n > 1")
    ordered = parts.join(counts, "part").groupBy("id", "label", "outside", "size").agg(
        F.sort_array(F.collect_set(F.struct("n", "part"))).alias("parts")
    )
    placed = saved(
        ordered.select("id", "label", "outside", "size", F.posexplode("parts").alias("at", "part"), F.size("parts").alias("shared"))
        .select("id", "label", "outside", "size", "part.part", (F.col("size") - F.col("shared") + F.col("at")).alias("at"))
        .where(f"at <= size - ceil({percent} * size / 100)"),
        "rare-parts",
    )
    small = placed.where(f"at <= size - ceil(2 * {percent} * size / {100 + percent})").alias("s")
    large = placed.alias("l")
    common = "least(s.size - s.at, l.size - l.at)"
    return (
        small.join(large, F.expr(
            "s.part = l.part AND s.label <> l.label AND (s.outside OR l.outside) AND (s.size, s.id) < (l.size, l.id)"
            f" AND 100 * s.size >= {percent} * l.size AND {100 + percent} * {common} >= {percent} * (s.size + l.size)"
        )).select(F.col("s.id").alias("u"), F.col("l.id").alias("v")).distinct()
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = 5, similarity_percent: int = 80, bands: int = 32, rows: int = 6
) -> DataFrame:
    """Group documents whose sets of word shingles overlap by at least ``similarity_percent``.

    Words are split at ASCII white space and A-Z is lower-cased.  A text with fewer words than a shingle
    has its whole word sequence as its only shingle; a text without words, or a null one, has none and is
    linked with nothing.  With the default banding, a pair at exactly 80 percent shares a bucket with
    probability 0.99994 and a closer one more surely still.  Links are confirmed on the full sets.

    Documents with equal word sequences form one class, and only its smallest id takes part in the search.
    In large groups of similar texts, most are joined through few pairs (see ``bucket_components``).  For those
    left over, an exact search by rare shingles finds every link that could still join two groups.

    Rows whose doc_id is null are left out; a repeated row is returned as often as it stands in the table.  Returns
    doc_id, n_shingles, component_id (the smallest id in the group) and kept (true for that id alone).
    """
    documents = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    by_text = ["class_hi", "class_lo", "n_shingles"]
    share = similarity_percent / 100
    slack = 5 * (share * (1 - share) / (bands * rows)) ** 0.5

    def groups() -> DataFrame:
        sketches = saved(minhash_sketches(documents, shingle_words, bands, rows), "minhash")
        first = F.min(F.struct("doc_id", "signature", "bands")).alias("first")
        reps = saved(sketches.where("n_shingles > 0").groupBy(*by_text).agg(first).select(*by_text, "first.*"), "texts")
        members = shared_buckets(reps.select(F.explode("bands").alias("key"), F.col("doc_id").alias("id")))
        needed = saved(members.select(F.col("id").alias("doc_id")).distinct(), "compared")
        sets = saved(shingle_sets(documents.join(needed, "doc_id", "left_semi"), shingle_words), "shingles")
        sizes = reps.join(needed, "doc_id", "left_semi").select("doc_id", "n_shingles", "signature")

        def likeness(pairs: DataFrame) -> DataFrame:
            u, v = (sizes.toDF(k, f"n_{k}", f"signature_{k}") for k in "uv")
            return (
                pairs.join(u, "u").join(v, "v")
                .where(f"100 * least(n_u, n_v) >= {similarity_percent} * greatest(n_u, n_v)")
                .select("u", "v", _agreement("signature_u", "signature_v").alias("score")).where(F.col("score") >= share - slack)
            )

        def confirm(pairs: DataFrame) -> DataFrame:
            return _confirmed(pairs, sets, similarity_percent)

        def rest(unsettled: DataFrame) -> DataFrame:
            return confirm(saved(rare_part_pairs(unsettled, sets, similarity_percent), "pairs"))

        found = bucket_components(members, likeness, confirm, rest).withColumnRenamed("node", "doc_id")
        texts = reps.join(found, "doc_id", "left").select(*by_text, F.coalesce("component", "doc_id").alias("component"))
        return sketches.join(texts, by_text, "left").select(
            "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
        )

    return settled(groups, "near-duplicates").withColumn("kept", F.col("component_id") == F.col("doc_id"))
