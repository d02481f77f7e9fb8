"""Removal of byte strings shared between documents, by a suffix sort that stops at the threshold depth."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.llm import repeats, tokens
from tallygate.llm.storage import saved

DIGIT = 8
# How many suffixes a task sorts at once, and of how many runs it looks through the suffixes at once.
SORTED_SUFFIXES = 1_000_000
BLOCK_RUNS = 50_000


def _run_text(length: int, first_digit: int) -> np.dtype:
    """A run of suffixes that share their first digit: its place, and its text through the last suffix."""
    longest = 2 * length - first_digit
    return np.dtype([("doc", "i8"), ("start", "i4"), ("count", "i4"), ("piece", "i4"), ("text", "u1", (longest,))])


def _digits(runs: np.ndarray, length: int, shares: int = 1, share: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of the runs, cut off at ``length`` bytes and written as big-endian numbers; their document and start.

    With several ``shares``, only the suffixes of one are returned.  Equal suffixes are in the same share.
    """
    wanted = []
    for at in range(0, len(runs), BLOCK_RUNS):
        count = runs["count"][at : at + BLOCK_RUNS]
        run, place = repeats.each_window(count)
        run += at
        if shares > 1:
            ends = np.zeros(len(run), np.uint64)
            for byte in (*range(DIGIT // 2), *range(length - DIGIT // 2, length)):
                ends = ends << np.uint64(8) | runs["text"][run, place + byte]
            mine = tokens.mix(ends) % np.uint64(shares) == share
            run, place = run[mine], place[mine]
        wanted.append((run, place))
    run, place = (np.concatenate(x) for x in zip(*wanted))
    text = np.zeros((len(run), -(-length // DIGIT) * DIGIT), np.uint8)
    text[:, :length] = np.lib.stride_tricks.sliding_window_view(runs["text"], length, axis=1)[run, place]
    out = np.zeros(len(run), [("doc", "i8"), ("start", "i4")])
    out["doc"], out["start"] = runs["doc"][run], runs["start"][run] + place
    return text.view(">u8"), out


def equal_suffixes(digits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Most-significant-digit radix sort of rows of digits; returns the rows that have equals, and their group.

    Each pass orders the rows within their group by the next digit and splits the group there.  A row alone in
    its group cannot be repeated and takes no part in later passes.  After the last digit, the rows of a group
    are equal.
    """
    rows, group = np.arange(len(digits)), np.zeros(len(digits), np.int64)
    for digit in digits.T:
        value = digit[rows].astype(np.uint64)
        order = np.lexsort((value, group))
        rows, value, group = rows[order], value[order], group[order]
        new = np.r_[True, (group[1:] != group[:-1]) | (value[1:] != value[:-1])][: len(rows)]
        group = np.cumsum(new)
        shared = np.bincount(group)[group] > 1
        rows, group = rows[shared], group[shared]
    return rows, group


def remove_shared_strings(documents: DataFrame, min_bytes: int = 50, first_digit: int = 12) -> DataFrame:
    """Cut each byte that lies in a string of ``min_bytes`` bytes which also starts in a smaller document.

    Texts are taken as UTF-8 bytes, and matches never cross documents.  The suffixes of all texts are ordered
    through their first ``min_bytes`` bytes only, one digit after another.  The first digit is not the leading
    bytes, of which there would be one for each suffix, but the ``first_digit`` bytes in the string with the
    least hash, which neighbouring suffixes share.  Suffixes alone with their first digit are out; runs of them that
    agree as a whole are settled together; the rest is sorted digit by digit.  Equal groups are the repeats.

    A null text counts as empty, rows with a null doc_id are left out, and doc_id must be unique.
    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept (the remaining bytes) and kept_sha256.
    """
    documents = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    count = repeats.parts(documents)
    runs = repeats.anchor_runs(documents, repeats.byte_tokens, min_bytes, first_digit, count)
    found = saved(repeats.repeated_runs(runs, within=False, count=count), "repeated-strings")

    record = _run_text(min_bytes, first_digit)

    def texts(data, values, at, doc, start, count, part) -> tuple[np.ndarray, np.ndarray]:
        out = np.zeros(len(at), record)
        width = record["text"].shape[0]
        padded = np.r_[data, np.zeros(width, np.uint8)]
        text = np.lib.stride_tricks.sliding_window_view(padded, width)[at]
        out["text"] = np.where(np.arange(width) < (count - 1 + min_bytes)[:, None], text, 0)
        out["doc"], out["start"], out["count"], out["piece"] = doc, start, count, part
        return (part // repeats.PIECES).astype(np.uint64), out

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, _ = repeats.unpack(batches, record)
        for piece in np.unique(rows["piece"]):
            runs = rows[rows["piece"] == piece]
            shares = 1 + int(runs["count"].sum()) // SORTED_SUFFIXES
            for share in range(shares):
                digits, places = _digits(runs, min_bytes, shares, share)
                same, group = equal_suffixes(digits)
                order = np.lexsort((places["start"][same], places["doc"][same], group))
                again = places[same[order]]
                if len(again):
                    yield repeats.found_batch(again[repeats.repeated(group[order], again["doc"], within=False)])

    runs = repeats.open_runs(documents, found, repeats.byte_tokens, texts, count)
    single = repeats.by_part(runs, count).mapInArrow(sort, repeats.FOUND)
    spans = found.where("part < 0").union(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*batch.columns):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                gone = repeats.covered(found.values, len(data), min_bytes)
                kept = data[~gone].tobytes()
                n_spans = int(np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1))
                rows.append((doc_id.as_py(), len(data), int(gone.sum()), n_spans, kept, hashlib.sha256(kept).hexdigest()))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return documents.join(spans, "doc_id", "left").select(F.col("doc_id").cast("long"), "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
