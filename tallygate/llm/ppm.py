"""Language-model scores by prediction by partial matching (PPM) over bytes, beside a word unigram baseline."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.llm import tokens
from tallygate.llm.storage import saved, settled

ORDER = 5
HELD_KEYS = 1_500_000
END = np.uint64(1)  # the key of the token that ends every text
WORD, GRAM = 0, 1


def _streams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a byte and the ORDER bytes before it, for all texts, and where each text's keys start.

    A text is its words joined by one space and closed by a line feed; line feeds also stand before it.
    """
    pad, raw = b"\n" * ORDER, data.tobytes()
    texts = [pad + b" ".join(raw[a:b].split()) + b"\n" for a, b in zip(offsets[:-1], offsets[1:])]
    joined = np.frombuffer(b"".join(texts), np.uint8)
    keys = np.zeros(len(joined) - ORDER, np.uint64)
    for back in range(ORDER + 1):
        keys = (keys << np.uint64(8)) | joined[back : back + len(keys)]
    sizes = np.array([len(x) for x in texts])
    first = np.r_[0, np.cumsum(sizes)]
    inside = np.ones(len(keys), bool)  # not where the last byte belongs to the padding of the next text
    for start in first[1:-1]:
        inside[start - ORDER : start] = False
    return keys[inside], np.r_[0, np.cumsum(sizes - ORDER)]


def _tally(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    found, first = np.unique(keys[order], return_index=True)
    return found, np.add.reduceat(counts[order], first) if len(found) else counts


def corpus_counts(documents: DataFrame) -> DataFrame:
    """(kind, key, n): how often each word and each string of ORDER + 1 bytes occurs in all the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {WORD: [], GRAM: []}

        def flush(kind: int) -> Iterator[pa.RecordBatch]:
            if held[kind]:
                keys, n = _tally(*(np.concatenate(x) for x in zip(*held[kind])))
                held[kind] = []
                for at in range(0, len(keys), 100_000):
                    part = slice(at, at + 100_000)
                    kinds = np.full(len(keys[part]), kind, np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (kinds, keys[part].view(np.int64), n[part])], ["kind", "key", "n"])

        for rows, data, offsets in tokens.slices(batches, "text"):
            data = tokens.LOWER[data]
            start, end, _ = tokens.split_words(data, offsets)
            words = np.r_[tokens.spans(tokens.byte_values(data), start, end), np.full(len(rows), END)]
            for kind, keys in ((WORD, words), (GRAM, _streams(data, offsets)[0])):
                held[kind].append(np.unique(keys, return_counts=True))
                if sum(len(k) for k, _ in held[kind]) > HELD_KEYS:
                    held[kind] = [_tally(*(np.concatenate(x) for x in zip(*held[kind])))]
                    if len(held[kind][0][0]) > HELD_KEYS / 2:
                        yield from flush(kind)
        for kind in held:
            yield from flush(kind)

    rows = documents.select("text").mapInArrow(count, "kind int, key long, n long")
    return rows.groupBy("kind", "key").agg(F.sum("n").alias("n"))


class Model:
    """A byte-context trie in sorted arrays, with the escape estimates of PPM method D and symbol exclusion.

    In a context, each distinct byte gives half a count to the escape.

    A byte that a context has not seen is predicted by the next shorter context, after an escape.  The bytes
    the longer context has seen are then excluded, since they would have been coded there.  Those bytes are
    always known to the shorter context too, so what remains of its counts is fixed for each longer context.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, pairs: tuple[np.ndarray, np.ndarray] | None = None) -> None:
        """``keys`` and their ``counts`` may be only those whose last byte follows certain two others.

        ``pairs`` then holds the strings of two bytes of the whole corpus, with their counts.
        """
        self.symbols, self.contexts = [], []
        below = None
        for order in range(ORDER + 1):
            strings, times = pairs if pairs and order < 2 else (keys, counts)
            symbol, n = _tally(strings & np.uint64((1 << 8 * (order + 1)) - 1), times)
            context, first = np.unique(symbol >> np.uint64(8), return_index=True)
            total = np.add.reduceat(n, first) if len(n) else n
            kinds = np.diff(np.r_[first, len(n)])
            left, left_kinds = np.zeros(len(context)), np.full(len(context), 256) - kinds
            if below is not None and len(n):
                shorter = np.searchsorted(self.symbols[-1][0], symbol & np.uint64((1 << 8 * order) - 1))
                parent = np.searchsorted(below[0], context & np.uint64((1 << 8 * (order - 1)) - 1))
                left = below[1][parent] - np.add.reduceat(self.symbols[-1][1][shorter], first)
                left_kinds = below[2][parent] - kinds
            self.symbols.append((symbol, n))
            self.contexts.append((context, total, kinds, left, left_kinds))
            below = (context, total, kinds)

    @staticmethod
    def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(table):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return at, table[at] == keys

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """log10 of the probability of the last byte of each key after the others."""
        out, rest = np.zeros(len(keys)), np.arange(len(keys))
        # What the longer context leaves of this one's counts; below zero where there was no longer context.
        count, kinds = np.full(len(rest), -1.0), np.zeros(len(rest))
        for order in range(ORDER, -1, -1):
            key = keys[rest] & np.uint64((1 << 8 * (order + 1)) - 1)
            (context, total, own, left, left_kinds), (symbol, n) = self.contexts[order], self.symbols[order]
            node, exists = self._find(context, key >> np.uint64(8))
            place, seen = self._find(symbol, key)
            if len(context):
                top = exists & (count < 0)
                count, kinds = np.where(top, total[node], count), np.where(top, own[node], kinds)
                coded = np.where(seen, n[place] - 0.5, kinds / 2)
                out[rest] += np.where(exists & (kinds > 0), np.log10(np.maximum(coded, 0.5) / np.maximum(count, 1)), 0)
                count, kinds = np.where(exists, left[node], count), np.where(exists, left_kinds[node], kinds)
            rest, count, kinds = rest[~seen], count[~seen], kinds[~seen]
        out[rest] -= np.log10(np.where(count < 0, 256, np.maximum(kinds, 1)))  # a byte never seen at all
        return out


def _probabilities(strings: DataFrame, wanted: DataFrame) -> DataFrame:
    """(key, score): log10 of the probability of the last byte of each ``wanted`` key, after all training ``strings``.

    The two bytes before the last one say which strings a key's probability depends on, apart from the counts of pairs
    and single bytes.  So each task builds the part of the trie that its keys need, and no task holds all of it.
    """
    short = strings.groupBy(F.col("key").bitwiseAND(0xFFFF).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    pairs = short.column("key").to_numpy().view(np.uint64), short.column("n").to_numpy()

    def score(known: pa.Table, asked: pa.Table) -> pa.Table:
        model = Model(known.column("key").to_numpy().view(np.uint64), known.column("n").to_numpy(), pairs)
        keys = asked.column("key").to_numpy()
        return pa.table({"key": keys, "score": model.log10(keys.view(np.uint64))})

    context = F.shiftrightunsigned("key", 8).bitwiseAND(0xFFFF).alias("context")
    known, asked = strings.select("key", "n", context), wanted.select("key", context)
    return known.groupBy("context").cogroup(asked.groupBy("context")).applyInArrow(score, "key long, score double")


def _most(rows: DataFrame, limit: int) -> DataFrame:
    """The rows with the greatest ``n``, at most ``limit``: those from the lowest of some steps of n that still fits."""
    step = F.floor(8 * F.log2("n"))
    least, total = None, 0
    for row in sorted(rows.groupBy(step.alias("step")).count().collect(), reverse=True):
        total += row["count"]
        if total > limit:
            break
        least = row.step
    return rows.where(step >= least) if least is not None else rows.limit(0)


def _sorted_columns(rows: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray]:
    found = rows.select("key", value).toArrow()
    keys, values = found.column("key").to_numpy().view(np.uint64), found.column(value).to_numpy()
    order = np.argsort(keys)
    return keys[order], values[order]


def language_scores(
    documents: DataFrame, training: DataFrame, max_strings: int = 4_000_000, max_words: int = 1_000_000
) -> DataFrame:
    """Score every text by a PPM model and by a smoothed word unigram model learnt from ``training``.

    A-Z is lower-cased; tokens are the words between ASCII white space and one end.  ``base_score`` sums
    log10((c + 1) / (N + V + 1)) over the tokens, with c the token's count, N all tokens and V the distinct ones
    in the training texts.  ``score`` is the log10 probability that PPM gives to the same tokens, as bytes.

    Counts and probabilities come from all training texts.  Tasks hold the probabilities of up to ``max_strings`` frequent
    byte strings and the counts of up to ``max_words`` frequent words; all others are looked up by joins, so these
    bounds change the speed and not the scores.

    A null text counts as empty, and an empty table gives an empty one; rows with a null doc_id are left out.  Repeated rows
    are scored each.  Returns doc_id, n_tokens, n_known (tokens with c > 0), train_tokens (N), base_score and score.
    """
    return settled(lambda: _scored(documents, training, max_strings, max_words), "language-scores")


def _scored(documents: DataFrame, training: DataFrame, max_strings: int, max_words: int) -> DataFrame:
    spark = documents.sparkSession
    counts = saved(corpus_counts(training), "language-counts")
    words = counts.where(F.col("kind") == WORD).select("key", "n")
    strings = counts.where(F.col("kind") == GRAM).select("key", "n")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    whole = size.n + size.v + 1
    common_words = spark.sparkContext.broadcast(_sorted_columns(_most(words, max_words), "n"))
    common_strings = spark.sparkContext.broadcast(_sorted_columns(_probabilities(strings, _most(strings, max_strings)), "score"))

    def lists(keys: np.ndarray, missing: np.ndarray, first: np.ndarray) -> pa.Array:
        """The missing keys of each text."""
        ends = np.r_[0, np.cumsum(missing)][first].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[missing].view(np.int64)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known_words, n), (known_strings, log10) = common_words.value, common_strings.value
        for rows, data, offsets in tokens.slices(batches, "text"):
            data = tokens.LOWER[data]
            start, end, first = tokens.split_words(data, offsets)
            word = np.insert(tokens.spans(tokens.byte_values(data), start, end), first[1:], END)
            first = first + np.arange(len(first))
            at, known = Model._find(known_words, word)
            base = np.where(known, np.log10((n[at] + 1) / whole) if len(n) else 0, 0.0)
            keys, begin = _streams(data, offsets)
            distinct, back = np.unique(keys, return_inverse=True)
            place, held = Model._find(known_strings, distinct)
            score = np.where(held, log10[place] if len(log10) else 0, 0.0)[back]
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.array(np.diff(first)), lists(word, ~known, first), lists(keys, ~held[back], begin),
                pa.array(np.add.reduceat(base, first[:-1])), pa.array(np.add.reduceat(score, begin[:-1])),
            ], ["doc_id", "n_tokens", "rare_words", "rare_strings", "base_score", "score"])

    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    found = texts.mapInArrow(
        look_up, "doc_id long, n_tokens long, rare_words array<long>, rare_strings array<long>, base_score double, score double"
    )
    found = saved(found.withColumn("row", F.monotonically_increasing_id()), "scores")

    times = lambda column: found.select("row", F.explode(column).alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
    rare_words = times("rare_words").join(words, "key", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(whole))).alias("more_base"),
        F.sum(F.when(F.col("n").isNull(), F.col("times")).otherwise(0)).alias("unknown"),
    )
    rare_strings = saved(times("rare_strings"), "rare-strings")
    scores = _probabilities(strings, rare_strings.select("key").distinct())
    rare_strings = rare_strings.join(scores, "key").groupBy("row").agg(F.sum(F.col("times") * F.col("score")).alias("more_score"))
    more = lambda column: F.coalesce(column, F.lit(0))
    return found.drop("rare_words", "rare_strings").join(rare_words, "row", "left").join(rare_strings, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_tokens") - more("unknown")).alias("n_known"), F.lit(size.n).cast("long").alias("train_tokens"),
        (F.col("base_score") + more("more_base")).alias("base_score"), (F.col("score") + more("more_score")).alias("score"),
    )
