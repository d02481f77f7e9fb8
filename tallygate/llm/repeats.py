"""Windows of a fixed number of tokens that occur more than once in a corpus.

Comparing every window of every text would shuffle a row per token.  Instead each window belongs to its
anchor, the run of ``anchor`` tokens in it with the least hash.  Equal windows have equal anchors, and
neighbouring windows mostly share one, so a text is cut into few runs of windows, one for each anchor:

1. ``anchor_runs`` deals the runs out by anchor.  ``repeated_runs`` finds runs that are equal as a whole,
   and marks those that may share single windows with other runs as open.  Two such windows agree on the
   anchor and on half of the other tokens to its left or to its right, so two hashes rule most out.
2. ``open_runs`` fetches the text of open runs, for the caller to compare window by window.

Rows travel packed: one row holds many runs for one part of the hash space, with the bytes of each field
side by side, which compresses well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.llm import tokens

PACKED = "part int, packed binary"
FOUND = "doc_id long, start int, count int, part int"
RUN = np.dtype([("run", "u8"), ("left", "u4"), ("right", "u4"), ("piece", "u1"), ("doc", "i8"), ("start", "i4"), ("count", "i4")])
HELD_ROWS = 500_000
# Parts are cut into pieces, which a task can compare one after another.
PIECES = 8
# Text for one part.
PART_BYTES = 16 << 20

# Turns the bytes and offsets of a slice of texts into one 64-bit value for each token, and the token where each text starts.
Tokenizer = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def word_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end, first = tokens.split_words(data, offsets)
    return tokens.spans(tokens.byte_values(data), start, end), first


def byte_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tokens.byte_values(data), offsets


def parts(documents: DataFrame) -> int:
    """Into how many parts the hash space is cut: at least one for each shuffle partition, and more for more text.

    A task holds a part in memory, so parts must not grow with the corpus.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))


def by_part(packed: DataFrame, count: int) -> DataFrame:
    """Bring the rows of each of ``count`` parts together, each part in a partition of its own."""
    return packed.repartitionById(count, "part")


def pack(rows: Iterator[tuple[np.ndarray, np.ndarray]], count: int) -> Iterator[pa.RecordBatch]:
    """Gather (hash, record) arrays and emit them by part, ``hash % count``."""

    def batch(held: list) -> pa.RecordBatch:
        part = np.concatenate([h for h, _ in held]) % np.uint64(count)
        order = np.argsort(part, kind="stable")
        found, first = np.unique(part[order], return_index=True)
        records = np.concatenate([r for _, r in held])[order]
        packed = [x.view(np.uint8).reshape(len(x), -1).T.tobytes() for x in np.split(records, first[1:])]
        return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(packed, pa.binary())], ["part", "packed"])

    held, size = [], 0
    for keys, records in rows:
        if len(keys):
            held.append((keys, records))
            size += len(keys)
        if size >= HELD_ROWS:
            yield batch(held)
            held, size = [], 0
    if held:
        yield batch(held)


def unpack(batches: Iterator[pa.RecordBatch], dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All records of a partition, and the part of each."""
    found, part = [np.zeros(0, dtype)], [np.zeros(0, np.int32)]
    for batch in batches:
        for number, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            found.append(np.frombuffer(packed.as_buffer(), np.uint8).reshape(dtype.itemsize, -1).T.copy().view(dtype)[:, 0])
            part.append(np.full(len(found[-1]), number, np.int32))
    return np.concatenate(found), np.concatenate(part)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first least value in each ``width`` consecutive ones."""
    at, size = np.arange(len(values), dtype=np.int32), 1

    def join(step: int) -> tuple[np.ndarray, np.ndarray]:
        later = values[step:] < values[: len(values) - step]
        return np.where(later, values[step:], values[: len(values) - step]), np.where(later, at[step:], at[: len(at) - step])

    while size * 2 <= width:
        values, at = join(size)
        size *= 2
    return join(width - size)[1] if width > size else at


def anchor_runs(documents: DataFrame, tokenize: Tokenizer, length: int, anchor: int, count: int) -> DataFrame:
    """The runs of windows of ``length`` tokens that share an anchor, packed by anchor into ``count`` parts."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, data, offsets in tokens.slices(batches, "text"):
            values, first = tokenize(data, offsets)
            if len(values) < length:
                continue
            grams = tokens.windows(values, anchor)
            owner = _least(grams, length - anchor + 1)
            fits = np.ones(len(values), bool)  # not where a window would reach into the next text
            for back in first[1:]:
                fits[max(0, back - length + 1) : back] = False
            window = np.flatnonzero(fits[: len(owner)])
            owner = owner[window]
            new = np.flatnonzero(np.r_[True, (np.diff(window) != 1) | (np.diff(owner) != 0)][: len(window)])
            size = np.diff(np.r_[new, len(window)])
            start = window[new]
            doc = np.searchsorted(first, start, "right") - 1
            out = np.zeros(len(start), RUN)
            out["run"] = tokens.spans(values, start, start + size - 1 + length)
            half = -(-(length - anchor) // 2)
            begin = owner[new]
            out["piece"] = grams[begin] >> np.uint64(61)
            out["left"] = tokens.spans(values, np.maximum(begin - half, 0), begin + anchor) >> np.uint64(32)
            out["right"] = tokens.spans(values, begin, np.minimum(begin + anchor + half, len(values))) >> np.uint64(32)
            out["doc"] = rows.column(0).to_numpy(zero_copy_only=False)[doc]
            out["start"], out["count"] = start - first[doc], size
            yield grams[begin], out

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda b: pack(runs(b), count), PACKED)


def _first_of(group: np.ndarray) -> np.ndarray:
    """For sorted groups, the place where each row's group begins."""
    new = np.r_[True, group[1:] != group[:-1]]
    return np.flatnonzero(new)[np.cumsum(new) - 1]


def repeated(group: np.ndarray, doc: np.ndarray, within: bool) -> np.ndarray:
    """Rows with an equal one before them, in groups sorted by place.

    With ``within``, an earlier place in the same document counts; otherwise only a smaller document does.
    """
    first = _first_of(group)
    return first != np.arange(len(group)) if within else doc != doc[first]


def found_batch(records: np.ndarray, count: np.ndarray | None = None, part: np.ndarray | None = None) -> pa.RecordBatch:
    """Rows of FOUND; without a count, single windows, and without a part, windows known to be repeated."""
    count = np.ones(len(records), np.int32) if count is None else count
    part = np.full(len(records), -1, np.int32) if part is None else part
    columns = [np.ascontiguousarray(x) for x in (records["doc"], records["start"], count, part)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc_id", "start", "count", "part"])


def in_company(key: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Rows whose key also occurs with another value of ``other``."""
    order = np.lexsort((other, key))
    key, other = key[order], other[order]
    end = np.r_[np.flatnonzero(key[1:] != key[:-1]) + 1, len(key)]
    last = np.repeat(end - 1, np.diff(np.r_[0, end]))
    out = np.zeros(len(key), bool)
    out[order] = other[_first_of(key)] != other[last]
    return out


def each_window(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of so many windows: the run of each window, and its place there."""
    run = np.repeat(np.arange(len(count)), count)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)


def repeated_runs(runs: DataFrame, within: bool, count: int) -> DataFrame:
    """(doc_id, start, count, part): windows known to be repeated have part -1, open ones ``part * PIECES + piece``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, part = unpack(batches, RUN)
        if not len(rows):
            return
        order = np.lexsort((rows["start"], rows["doc"], rows["run"]))
        rows, part = rows[order], part[order]
        again = repeated(rows["run"], rows["doc"], within)
        is_open = np.zeros(len(rows), bool)
        for side in ("left", "right"):
            both = in_company(rows[side], rows["run"])
            is_open |= both if within else both & in_company(rows[side], rows["doc"])
        keep = again | is_open
        yield found_batch(rows[keep], rows["count"][keep], np.where(again, -1, part * PIECES + rows["piece"])[keep])

    return by_part(runs, count).mapInArrow(compare, FOUND)


def open_runs(documents: DataFrame, found: DataFrame, tokenize: Tokenizer, record: Callable, count: int) -> DataFrame:
    """The open runs with their text, packed into ``count`` parts.

    ``record`` makes (hash, records) from the bytes and token values of some texts and, for each run, its
    first token there, its document, its start, its number of windows and its part.
    """
    lists = found.where("part >= 0").groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", "part")).alias("runs"))
    texts = documents.select("doc_id", "text").join(lists, "doc_id").select(F.col("doc_id").cast("long"), "text", "runs")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, data, offsets in tokens.slices(batches, "text"):
            values, first = tokenize(data, offsets)
            doc = np.repeat(np.arange(len(rows)), rows.column(2).value_lengths().to_numpy())
            start, size, part = (x.to_numpy() for x in rows.column(2).flatten().flatten())
            ids = rows.column(0).to_numpy(zero_copy_only=False)
            yield record(data, values, first[doc] + start, ids[doc], start, size, part)

    return texts.mapInArrow(lambda b: pack(runs(b), count), PACKED)


def covered(starts: list[dict] | None, n_tokens: int, length: int) -> np.ndarray:
    """Which tokens of a text lie in one of the windows, given as dicts of start and count."""
    edge = np.zeros(n_tokens + 1, np.int64)
    if starts is not None and len(starts):
        start, count = (x.to_numpy() for x in starts.flatten())
        np.add.at(edge, start, 1)
        np.add.at(edge, start + count - 1 + length, -1)
    return np.cumsum(edge[:-1]) > 0
