"""Fuzzy line deduplication: shared word runs, edit similarity and connected groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.llm.components import bucket_components, different_buckets
from tallygate.llm.storage import all_settled, saved, settled
from tallygate.llm.text import let, words

# Short words are mostly the same few in all lines of a language, so they tell little apart.
SHORT_WORD = 4
# Without these, less than half of an English text is left, and still enough to tell most lines apart.
FREQUENT = "etaoin "
# Rows of a bucket that one part of a join pairs with the others.
PART_ROWS = 2000
# The anchors are searched in so many turns, as there are many more of them than lines and all have to be shuffled.
ANCHOR_TURNS = 4


def _normal_lines(text: Column) -> Column:
    """The lines in lower case, with every digit as 0."""
    return F.split(F.regexp_replace(F.lower(text), "[0-9]", "0"), "\n")


def _anchors(w: Column) -> Column:
    """Hashes by which lines with a few changed words still meet.

    They are runs of three long words, or of any three words where long ones are few, or any two words of a
    very short line.  The ranges overlap, so that a change that makes a word long or splits it does no harm.
    """
    long = lambda x: F.length(x) > SHORT_WORD
    runs = lambda t: let(F.transform(t, lambda x: F.xxhash64(x)), lambda h: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(h) - 3, F.lit(0))), lambda i: F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2))
    ))
    twos = F.flatten(F.transform(w, lambda x, i: F.transform(
        F.filter(F.slice(w, i + 2, F.size(w)), lambda y: long(x) | long(y)), lambda y: F.xxhash64(x, y)
    )))
    none = F.expr("cast(array() as array<bigint>)")
    return let(F.filter(w, long), lambda t: F.array_distinct(F.concat(
        F.when(F.size(t) >= 8, runs(t)).otherwise(none),
        F.when((F.size(t) <= 10) & (F.size(w) >= 7), runs(w)).otherwise(none),
        F.when(F.size(w) <= 8, twos).otherwise(none),
    )))


def line_fingerprints(documents: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, line_no, hash, n_chars, anchors) of every line with at least ``min_words`` words."""

    def fingerprint(line: Column, number: Column) -> Column:
        parts = let(words(line), lambda w: F.struct(
            F.size(w).alias("n"), F.xxhash64(w).alias("hash"), F.length(F.array_join(w, " ")).alias("n_chars"),
            F.when(F.size(w) >= min_words, _anchors(w)).alias("anchors"),
        ))
        return F.struct(number.alias("line_no"), parts.alias("line"))

    made = documents.where("doc_id IS NOT NULL").select(
        "doc_id", F.inline_outer(F.transform(_normal_lines(F.col("text")), fingerprint))
    )
    return made.where(F.col("line.n") >= min_words).select("doc_id", "line_no", "line.hash", "line.n_chars", "line.anchors")


def _rare_letters(text: Column) -> Column:
    """The text without its most frequent letters.  Leaving letters out never makes two texts differ by more edits."""
    return F.translate(text, FREQUENT, "")


def _pieces_allow(a: Column, b: Column, limit: Column, size: int) -> Column:
    """Whether ``a`` can become ``b`` by ``limit`` edits, judged by its pieces of ``size`` letters.

    An edit changes one piece at most, so all others must stand somewhere in ``b``.  That rules out most unlike texts, in
    far less time than their distance takes.
    """
    pieces = F.regexp_extract_all(a, F.lit(f"(.{{{size}}})"), F.lit(1))
    return F.size(F.filter(pieces, lambda piece: ~F.contains(b, piece))) <= limit


def _within(u: Column, v: Column, percent: int) -> Column:
    """Whether the edit distance of two texts is at most ``percent`` percent of the longer one.

    Equal words at both ends do not change the distance, so only what is between them is compared.  Replacing each word there
    by its counterpart, and removing those without one, is one way to edit.  If that is short enough, the distance is not
    computed; nor is it if too many pieces of one text are missing in the other.
    """
    limit = F.floor(F.greatest(F.length(u), F.length(v)) * percent / 100).cast("int")

    def equal(a: Column, b: Column) -> Column:
        """The number of equal words before the first difference."""
        at = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
        return let(at, lambda n: F.when(n > 0, n - 1).otherwise(F.size(a)))

    def between(w: Column) -> Column:
        end = let(equal(F.reverse(w.a), F.reverse(w.b)), lambda n: F.least(n, F.size(w.a) - w.start, F.size(w.b) - w.start))
        inner = lambda x, n: F.slice(x, w.start + 1, F.size(x) - w.start - n)
        return let(end, lambda n: F.struct(inner(w.a, n).alias("a"), inner(w.b, n).alias("b")))

    def cost(a: Column, b: Column) -> Column:
        return F.when(a == b, 0).otherwise(F.greatest(F.length(a), F.length(b)) + (a.isNull() | b.isNull()).cast("int"))

    def close(w: Column) -> Column:
        replaced = F.aggregate(F.zip_with(w.a, w.b, cost), F.lit(0), lambda total, x: total + x)
        # Every word takes the space behind it along, so that a removed word counts with its space.
        text = lambda x: F.array_join(F.transform(x, lambda word: F.concat(word, F.lit(" "))), "")
        near = lambda a, b, most: F.call_function("levenshtein", a, b, most) >= 0
        # The time grows with the limit, and most texts that are alike are so by far.
        return F.when(replaced <= limit, True).otherwise(let(F.struct(text(w.a).alias("a"), text(w.b).alias("b")), lambda t: (
            _pieces_allow(t.a, t.b, limit, 8) & (near(t.a, t.b, F.floor(limit / 8).cast("int")) | near(t.a, t.b, limit))
        )))

    split = F.struct(F.split(u, " ").alias("a"), F.split(v, " ").alias("b"))
    started = let(split, lambda w: F.struct(w.a.alias("a"), w.b.alias("b"), equal(w.a, w.b).alias("start")))
    return let(let(started, between), close)


def _shared_anchors(lines: DataFrame) -> DataFrame:
    """The rows (key, id) of anchors that several different lines have; ``id`` is the line's hash."""
    found = None
    for turn in range(ANCHOR_TURNS):
        keys = F.filter("anchors", lambda x: F.pmod(x, F.lit(ANCHOR_TURNS)) == turn)
        # Dealt by key once, for both the search and the join.
        rows = lines.select(F.col("hash").alias("id"), F.explode(keys).alias("key")).repartition("key")
        several = rows.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least <> most").select("key")
        part = saved(rows.join(several, "key").select("key", "id").distinct(), "buckets")
        found = part if found is None else found.union(part)
    return found


def _pairs_between_groups(rows: DataFrame, different: int) -> DataFrame:
    """All pairs (u, v) of rows (key, id, label, n_chars) with the same key, different labels and close lengths.

    Large buckets are dealt over several parts, so that no task has to pair one alone.
    """
    parts = rows.groupBy("key").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"), F.min("label").alias("a"), F.max("label").alias("b"))
    dealt = rows.join(parts.where("a <> b").select("key", "parts"), "key")
    u = dealt.withColumn("part", F.pmod(F.hash("id"), "parts")).alias("u")
    v = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("v")
    return u.join(v, F.expr(
        "u.key = v.key AND u.part = v.part AND u.id < v.id AND u.label <> v.label"
        f" AND abs(u.n_chars - v.n_chars) * 100 <= greatest(u.n_chars, v.n_chars) * {different}"
    )).select(F.col("u.id").alias("u"), F.col("v.id").alias("v")).distinct()


def _line_groups(documents: DataFrame, shared: DataFrame, distinct: DataFrame, similarity_percent: int) -> DataFrame:
    """(hash, component) of the distinct lines that are linked to others by a small edit distance."""
    different = 100 - similarity_percent
    spark = documents.sparkSession
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    members = different_buckets(shared)
    # Anchors that no other line has tell nothing about a pair.
    anchors = shared.groupBy(F.col("id").alias("hash")).agg(F.collect_list("key").alias("anchors"))
    compared = saved(distinct.join(anchors, "hash"), "compared-lines")
    wanted = saved(compared.groupBy("first.doc_id").agg(F.collect_list(F.struct("first.line_no", "hash")).alias("wanted")), "wanted-lines")
    texts = saved(documents.select("doc_id", "text").join(wanted, "doc_id").select(F.inline_outer(
        let(_normal_lines(F.col("text")), lambda t: F.transform("wanted", lambda x: F.struct(
            x.hash.alias("hash"), F.array_join(words(F.get(t, x.line_no)), " ").alias("line")
        )))
    )), "line-texts")
    sides = lambda rows, *names: (rows.select(F.col("hash").alias(k), *[F.col(c).alias(f"{c}_{k}") for c in names]) for k in "uv")

    def likeness(pairs: DataFrame) -> DataFrame:
        """The number of shared anchors of pairs of close lengths."""
        u, v = sides(compared, "n_chars", "anchors")
        longer = F.greatest("n_chars_u", "n_chars_v")
        return pairs.join(u, "u").join(v, "v").where(F.abs(F.col("n_chars_u") - F.col("n_chars_v")) * 100 <= longer * different).select(
            "u", "v", F.size(F.array_intersect("anchors_u", "anchors_v")).alias("score")
        )

    def beside(pairs: DataFrame, rows: DataFrame, *names: str) -> DataFrame:
        """The pairs with columns of both lines.  Comparing takes long for few bytes, so the number of tasks is given."""
        u, v = sides(rows, *names)
        return pairs.join(u, "u").repartition(tasks, "v").join(v, "v")

    def confirm(pairs: DataFrame) -> DataFrame:
        return beside(pairs, texts, "line").where(_within(F.col("line_u"), F.col("line_v"), different)).select("u", "v")

    def rest(unsettled: DataFrame) -> DataFrame:
        """The links between lines of different groups; most pairs are ruled out without their whole texts."""
        lengths = compared.select(F.col("hash").alias("id"), "n_chars")
        rows = saved(members.join(unsettled.select("id", "label").join(lengths, "id"), "id"), "unsettled-lines")
        letters = texts.join(unsettled.select(F.col("id").alias("hash")).distinct(), "hash").select(
            "hash", _rare_letters(F.col("line")).alias("rare"), F.length("line").alias("n_chars")
        )
        limit = F.floor(F.greatest("n_chars_u", "n_chars_v") * different / 100).cast("int")
        near = _pieces_allow(F.col("rare_u"), F.col("rare_v"), limit, 4) & (
            F.call_function("levenshtein", F.col("rare_u"), F.col("rare_v"), limit) >= 0
        )
        pairs = saved(_pairs_between_groups(rows, different), "pairs")
        return confirm(saved(beside(pairs, letters, "rare", "n_chars").where(near).select("u", "v"), "pairs"))

    return bucket_components(members, likeness, confirm, rest, turns=2, tries=2).select(F.col("node").alias("hash"), "component")


def _repeated_lines(documents: DataFrame, min_words: int, similarity_percent: int) -> DataFrame:
    def lines_and_anchors() -> list[DataFrame]:
        made = saved(line_fingerprints(documents, min_words), "anchored-lines")
        return [made.drop("anchors"), _shared_anchors(made)]

    lines, shared = all_settled(lines_and_anchors, "lines", "shared-anchors")
    first = F.min(F.struct("doc_id", "line_no")).alias("first")
    distinct = saved(lines.groupBy("hash").agg(first, F.min("n_chars").alias("n_chars")), "distinct-lines")
    groups = _line_groups(documents, shared, distinct, similarity_percent)
    grouped = distinct.select("hash", "first").join(groups, "hash", "left").withColumn("component", F.coalesce("component", "hash"))
    keep = grouped.groupBy("component").agg(F.min("first").alias("keep"), F.count("*").alias("n"))
    moved = saved(grouped.join(keep.where("n > 1"), "component").select("hash", "keep"), "grouped-lines")
    return (
        lines.select("hash", "doc_id", "line_no").join(distinct.select("hash", "first"), "hash").join(moved, "hash", "left")
        .where(F.struct("doc_id", "line_no") != F.coalesce("keep", "first"))
        .groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped_lines"))
    )


def repeated_lines(documents: DataFrame, min_words: int = 5, similarity_percent: int = 90) -> DataFrame:
    """(doc_id, dropped_lines): the numbers, from 0, of the lines that stand earlier, word for word or nearly.

    Lines end at ``\\n`` and are compared in lower case with digits as 0 and white space as one space.  Two
    lines are linked if they are equal so, or if their edit distance is at most ``100 - similarity_percent`` percent of
    the longer line.  Of each connected group, the line of the smallest (doc_id, line number) stays.

    Only lines that share an anchor (see ``_anchors``) are compared.  Those with a few changed words nearly always
    do; with single letters changed all over a line, so that most words differ, some pairs are missed.  Of the lines that
    share an anchor, most are joined through few pairs (see ``bucket_components``); then all pairs that could still
    join two groups are compared, so no link between them is lost.

    Lines with fewer than ``min_words`` words are never dropped: they repeat by chance.  Rows with a null doc_id or text
    have no lines; rows with the same doc_id count as one document.
    """
    return settled(lambda: _repeated_lines(documents, min_words, similarity_percent), "dropped-lines")


def without_lines(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """``documents`` with all columns and rows, less the lines that ``repeated_lines`` names; text is empty if none is left."""
    text = let(F.split(F.col("d.text"), "\n"), lambda t: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(t) - 1), "r.dropped_lines"), lambda i: F.get(t, i)
    ), "\n"))
    kept_text = F.when(F.col("r.dropped_lines").isNull(), F.col("d.text")).otherwise(text).alias("text")
    return documents.alias("d").join(dropped.alias("r"), F.col("d.doc_id") == F.col("r.doc_id"), "left").select(
        *[kept_text if c == "text" else F.col(f"d.`{c}`") for c in documents.columns]
    )


def deduplicate_lines(documents: DataFrame, min_words: int = 5, similarity_percent: int = 90) -> DataFrame:
    """Remove the lines found by ``repeated_lines`` from all documents, keeping the first occurrence of each group."""
    return without_lines(documents, repeated_lines(documents, min_words, similarity_percent))


def wholly_repeated(documents: DataFrame, dropped: DataFrame, min_words: int = 5) -> DataFrame:
    """The doc_id of documents of which nothing of their own is left without their ``dropped`` lines.

    ``documents`` are the whole ones and ``dropped`` is what ``repeated_lines`` returned for them.  A document that loses
    lines counts if all its other lines have under ``min_words`` words and stand in an earlier document too.
    """
    counted = let(F.transform(_normal_lines(F.col("text")), words), lambda lines: F.struct(
        F.size(F.filter(lines, lambda w: F.size(w) >= min_words)).alias("n_long"),
        F.array_distinct(F.transform(
            F.filter(lines, lambda w: (F.size(w) > 0) & (F.size(w) < min_words)), lambda w: F.xxhash64(w)
        )).alias("short"),
    ))
    lines = saved(documents.where("doc_id IS NOT NULL").select("doc_id", counted.alias("lines")).select("doc_id", "lines.*"), "line-counts")
    first = lines.select("doc_id", F.explode("short").alias("hash")).groupBy("hash").agg(F.min("doc_id").alias("first"))
    stubs = lines.join(dropped, "doc_id").where(F.col("n_long") <= F.size("dropped_lines"))
    return (
        stubs.select("doc_id", F.explode_outer("short").alias("hash")).join(first, "hash", "left")
        .groupBy("doc_id").agg(F.max(F.coalesce(F.col("first") == F.col("doc_id"), F.lit(False))).alias("own"))
        .where("NOT own").select("doc_id")
    )
