"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive.

Every anchor is scored exactly against every vector, a block of anchors with a block of vectors at a time.  Scores come
from tables instead of multiplications: for eight dimensions of an anchor, a table holds the sums of all 256 subsets
of its components.  A vector is stored as bit planes, one byte for eight dimensions of one binary digit;
the byte picks the sum that this digit contributes, and shifts and additions put the digits together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.llm.storage import saved
from tallygate.llm.vectors import is_usable, matrix

ROWS_PER_BLOCK = 4096
ANCHORS_PER_BLOCK = 512
# Rows scored at once, so that their scores with a block of anchors stay in the processor's cache.
ROWS_AT_ONCE = 128

PLANES = pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())), ("bits", pa.int32()), ("planes", pa.binary())])
FOUND = pa.schema([("anchor_id", pa.int64()), ("target", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])


def bit_planes(x: np.ndarray) -> np.ndarray:
    """Binary digits of whole numbers as bytes [digit, group of eight dimensions, row]; the last digit is the sign's."""
    bits = int(np.abs(x).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((x >> b & 1).astype(np.uint8), axis=1, bitorder="little").T for b in range(bits)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums over every subset of eight components, as [group, subset, anchor]."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for i in range(8):
        sums[:, 1 << i : 2 << i] = sums[:, : 1 << i] + groups[:, i, None]
    return sums


def scores(planes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products [anchor, row]."""
    bits, groups, rows = planes.shape
    reach = int(np.abs(anchors).sum(1).max(initial=0)) << bits
    sums = subset_sums(anchors.astype(np.int32 if reach < 1 << 31 else np.int64))
    out = np.empty((len(anchors), rows), np.int64)
    for at in range(0, rows, ROWS_AT_ONCE):
        part = planes[:, :, at : at + ROWS_AT_ONCE]
        total = np.zeros((part.shape[2], len(anchors)), sums.dtype)
        for b in reversed(range(bits)):
            total <<= 1
            put_in = np.subtract if b == bits - 1 else np.add
            for g in range(groups):
                put_in(total, sums[g].take(part[b, g], axis=0), out=total)
        out[:, at : at + ROWS_AT_ONCE] = total.T
    return out


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_PER_BLOCK):
            part = batch.slice(at, ROWS_PER_BLOCK)
            ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
            order = np.argsort(ids)
            x = matrix(part, "x", np.int64)[order]
            if x.size and float(np.abs(x).max()) ** 2 * x.shape[1] >= 1 << 62:
                raise ValueError("vector components are too large for scores of 64 bits")
            planes = bit_planes(x)
            row = {"ids": [ids[order]], "labels": [labels[order]], "bits": [len(planes)], "planes": [planes.tobytes()]}
            yield pa.RecordBatch.from_pydict(row, PLANES)


# Yields (target, positions of rows) for an anchor from its label and targets, and the rows' labels and scores.
Choice = Callable[[int, list[int], np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray]]]


def _search(packed: DataFrame, anchors: DataFrame, choose: Choice, limit: int) -> DataFrame:
    """The first ``limit`` rows that ``choose`` finds for each anchor and target, by falling score and rising vec_id.

    Spark pairs blocks of anchors (vec_id, label, x, targets) with blocks of rows; it broadcasts the anchors only
    where their size allows, and else reads both sides again for each pair of partitions.
    """
    blocks = F.pmod(F.xxhash64("vec_id"), F.lit(-(-anchors.count() // ANCHORS_PER_BLOCK)))
    anchor = F.struct("vec_id", "label", "x", "targets")
    grouped = saved(anchors.groupBy(blocks.alias("block")).agg(F.collect_list(anchor).alias("anchors")), "anchor-blocks")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                cell = {name: batch.column(name)[i] for name in batch.schema.names}
                ids, labels = (cell[c].values.to_numpy() for c in ("ids", "labels"))
                planes = np.frombuffer(cell["planes"].as_py(), np.uint8).reshape(cell["bits"].as_py(), -1, len(ids))
                block = pa.RecordBatch.from_struct_array(cell["anchors"].values)
                found = []
                rows = zip(block["vec_id"].to_pylist(), block["label"].to_pylist(), block["targets"].to_pylist(),
                           scores(planes, matrix(block, "x", np.int64)))
                for anchor_id, label, targets, row in rows:
                    for target, at in choose(label, targets, labels, np.where(ids == anchor_id, np.iinfo(np.int64).min, row)):
                        found.append((np.full(len(at), anchor_id), np.full(len(at), target, np.int32), ids[at], row[at]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=FOUND)

    found = packed.crossJoin(grouped.select("anchors")).mapInArrow(score, "anchor_id long, target int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, scale: float = 256, positives: int = 5, negatives: int = 10,
    least_percent: int = 30, most_percent: int = 90,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` within a range of scores.

    ``vectors`` has vec_id, label (whole numbers) and embedding; ``is_anchor`` picks anchors by vec_id.  Components are
    multiplied by ``scale`` and rounded down, and scores are inner products of the results.  Positives are
    the other rows of the anchor's label with the highest scores.  Negatives have another label and a score from
    ``least_percent`` to ``most_percent`` of the positive's.  Ties go to the smaller vec_id.

    Rows with a null vec_id, label or vector, or with a null or non-finite component, take no part.  A shorter vector
    counts as zero in the missing dimensions.  Of rows with the same vec_id one counts, that with the
    least label and vector.  An anchor without positives, and a positive without negatives, has no row.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    usable = vectors.where(is_usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    size = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long"))
    padded = F.concat(x, F.array_repeat(F.lit(0).cast("long"), F.lit(-(-size // 8) * 8) - F.size("embedding")))
    rows = (
        usable.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row"))
        .select("vec_id", "row.label", "row.embedding").select("vec_id", "label", padded.alias("x"))
    )
    packed = saved(rows.mapInArrow(_pack, "ids array<long>, labels array<long>, bits int, planes binary"), "bit-planes")
    packed = packed.repartition(max(1, packed.count()))
    anchors = saved(rows.where(is_anchor), "anchors")

    def same_label(label, _targets, labels, row):
        at = np.flatnonzero((labels == label) & (row > np.iinfo(np.int64).min))
        yield 0, at[np.argsort(-row[at], kind="stable")[:positives]]

    def near_targets(label, targets, labels, row):
        ranges = [(-(-least_percent * t // 100), most_percent * t // 100) for t in targets]
        low, high = min(r[0] for r in ranges), max(r[1] for r in ranges)
        at = np.flatnonzero((labels != label) & (row >= low) & (row <= high))
        at = at[np.argsort(-row[at], kind="stable")]
        for i, (low, high) in enumerate(ranges):
            yield i + 1, at[(row[at] >= low) & (row[at] <= high)][:negatives]

    none = anchors.withColumn("targets", F.array().cast("array<long>"))
    best = saved(_search(packed, none, same_label, positives), "positives")
    targets = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "score")))["score"].alias("targets")
    )
    chosen = _search(packed, anchors.join(targets, "vec_id"), near_targets, negatives)
    ranked = best.select("anchor_id", F.col("rank").alias("target"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return chosen.join(ranked, ["anchor_id", "target"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
