"""Removal of repeated passages: winnowed anchors as seeds, extended to the repeats around them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.llm import repeats, tokens
from tallygate.llm.storage import saved

WINDOW = np.dtype([("window", "u8"), ("doc", "i8"), ("start", "i4")])


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, _ = repeats.unpack(batches, WINDOW)
    if len(rows):
        rows = rows[np.lexsort((rows["start"], rows["doc"], rows["window"]))]
        yield repeats.found_batch(rows[repeats.repeated(rows["window"], rows["doc"], within=True)])


def remove_repeated_passages(documents: DataFrame, min_words: int = 50, anchor_words: int = 6) -> DataFrame:
    """Cut every passage of at least ``min_words`` words that already stands earlier in the corpus.

    Words are split at ASCII white space and compared as they are.  Earlier means in a document with a smaller
    id, or further up in the same one.  Texts are joined on winnowed anchors (of each ``min_words`` words, the
    ``anchor_words`` with the least hash).  Around an anchor the match is extended to both sides: as a whole
    where all the words that depend on it agree, else window by window.  A word goes if a repeated window covers
    it; windows are judged on the texts as given.

    A null text counts as empty, rows with a null doc_id are left out, and doc_id must be unique.
    Returns doc_id, n_words, n_removed, text (the kept words joined by one space) and kept_sha256, its digest.
    """
    documents = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    count = repeats.parts(documents)
    runs = repeats.anchor_runs(documents, repeats.word_tokens, min_words, anchor_words, count)
    found = saved(repeats.repeated_runs(runs, within=True, count=count), "repeated-passages")

    def single_windows(data, values, at, doc, start, count, part) -> tuple[np.ndarray, np.ndarray]:
        run, place = repeats.each_window(count)
        out = np.zeros(len(run), WINDOW)
        out["window"] = tokens.spans(values, at[run] + place, at[run] + place + min_words)
        out["doc"], out["start"] = doc[run], start[run] + place
        return out["window"], out

    windows = repeats.open_runs(documents, found, repeats.word_tokens, single_windows, count)
    single = repeats.by_part(windows, count).mapInArrow(_repeated_windows, repeats.FOUND)
    spans = found.where("part < 0").union(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*batch.columns):
                words = (text.as_py() or "").encode().split()
                gone = repeats.covered(found.values, len(words), min_words)
                kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g]) if gone.any() else b" ".join(words)
                rows.append((doc_id.as_py(), len(words), int(gone.sum()), kept.decode(), hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "n_words", "n_removed", "text", "kept_sha256"])

    return documents.join(spans, "doc_id", "left").select(F.col("doc_id").cast("long"), "text", "spans").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string, kept_sha256 string"
    )
