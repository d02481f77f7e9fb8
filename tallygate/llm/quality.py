"""Quality rules whose thresholds are set from labelled documents with a guaranteed bound on false rejection."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.llm.storage import saved
from tallygate.llm.text import let, words

REPEAT_WORDS = 8
BINS = 400


def _repeat_words(w: Column) -> Column:
    """Words inside a window of eight words that occurs at least twice in the text."""
    last = F.size(w) - REPEAT_WORDS

    def covered(starts: Column) -> Column:
        """Length of the union of the windows that begin at the sorted positions."""
        step = lambda x, i: F.least(F.lit(REPEAT_WORDS), F.coalesce(F.get(starts, i + 1) - x, F.lit(REPEAT_WORDS)))
        return F.aggregate(F.transform(starts, step), F.lit(0), lambda a, x: a + x)

    def repeated(s: Column) -> Column:
        """Start positions whose hash has an equal neighbour in hash order."""
        twin = lambda x, i: (x.h == F.get(s, i + 1).h) | (x.h == F.get(s, i - 1).h)
        return F.sort_array(F.transform(F.filter(s, lambda x, i: F.coalesce(twin(x, i), F.lit(False))), lambda x: x.i))

    def count(h: Column) -> Column:
        by_hash = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
            let(by_hash, lambda s: let(repeated(s), covered))
        )

    window = lambda t: F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(t, i + k) for k in range(REPEAT_WORDS)])
    )
    hashed = F.transform(w, lambda x: F.xxhash64(x))
    return F.when(last < 1, 0).otherwise(let(hashed, lambda t: let(window(t), count)))


def text_measures(documents: DataFrame) -> DataFrame:
    """Counts over each whole text: words, their characters, symbols, repeated lines and words, and more.

    Words are split at ASCII white space.  n_dup_lines counts lines with a word that equal an earlier line,
    n_repeat_words the words in eight-word windows found twice or more, n_stutter the words equal to the
    word before, n_capitals the upper-case letters.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    measures = F.struct(
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("l").cast("long").alias("n_lines"),
        (F.size("l") - F.size(F.array_distinct("l"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("w")).cast("long").alias("n_repeat_words"),
        let(F.col("w"), lambda w: F.size(F.filter(w, lambda x, i: (i > 0) & (x == F.get(w, i - 1)))))
        .cast("long").alias("n_stutter"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    )
    with_word = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = documents.withColumns({"w": words(F.col("text")), "l": with_word})
    return split.select("doc_id", "lang", measures.alias("m")).select("doc_id", "lang", "m.*")


def _shares() -> dict[str, Column]:
    """The rules: each a share between 0 and 1 that grows as a text gets worse; null for a text without words."""
    return {
        "symbols": F.try_divide("n_symbols", "word_chars"),
        "capitals": F.try_divide("n_capitals", "word_chars"),
        "repeat_words": F.try_divide("n_repeat_words", "n_words"),
        "stutter": F.try_divide("n_stutter", "n_words"),
        "dup_lines": F.try_divide("n_dup_lines", "n_lines"),
    }


def _tail(k: Column, n: Column, risk: float) -> Column:
    """ln P(X <= k) for X binomial with n draws of probability ``risk``, summed term by term in logs."""
    odds = math.log(risk / (1 - risk))

    def add(acc: Column, i: Column) -> Column:
        term = acc.term + F.log((n - i + 1) / i) + odds
        top = F.greatest(acc.total, term)
        return F.struct(
            term.alias("term"),
            (top + F.log(F.exp(acc.total - top) + F.exp(term - top))).alias("total"),
        )

    first = n * math.log(1 - risk)
    steps = F.when(k > 0, F.sequence(F.lit(1), k.cast("int"))).otherwise(F.expr("cast(array() as array<int>)"))
    return F.aggregate(steps, F.struct(first.alias("term"), first.alias("total")), add, lambda a: a.total)


def safe_cutoffs(holdout: DataFrame, max_false_rejection: float, error: float) -> DataFrame:
    """The cutoff of each (stratum, rule), where one is safe and useful.

    ``holdout`` has stratum, rule, bin (the rule's share in steps of 1/BINS) and good.  A cutoff rejects
    all bins from it upwards.  It is safe if the exact binomial test rejects, at the corrected level, that
    more than the rule's part of ``max_false_rejection`` of good documents lie there.  Stricter cutoffs
    reject more, so testing from the mildest on needs no correction among cutoffs; the level is divided by
    the number of strata and rules (Bonferroni), and the rejection budget by the number of rules.  Of the
    safe cutoffs, the one that rejects the most bad documents is taken, each good one counting as four.
    """
    rules = len(_shares())
    cells = holdout.groupBy("stratum", "rule", "bin").agg(
        F.sum(F.col("good").cast("long")).alias("good"), F.sum((~F.col("good")).cast("long")).alias("bad")
    )
    cells = saved(cells, "quality-cells")
    strata = cells.select("stratum").distinct().count()
    group = Window.partitionBy("stratum", "rule")
    upwards = group.orderBy(F.desc("bin"))
    ranked = cells.select(
        "stratum", "rule", "bin", F.sum("good").over(upwards).alias("good"), F.sum("bad").over(upwards).alias("bad"),
        F.sum("good").over(group).alias("n"),
    )
    risk, level = max_false_rejection / rules, error / (rules * max(1, strata))
    safe = ranked.where((F.col("bin") > 0) & (F.col("good") <= risk * F.col("n"))).where(
        _tail(F.col("good"), F.col("n"), risk) <= math.log(level)
    )
    gain = F.col("bad") - 4 * F.col("good")
    return safe.where(gain > 0).groupBy("stratum", "rule").agg(
        F.max_by("bin", F.struct(gain, F.col("bin"))).alias("cutoff")
    )


def quality_rules(
    documents: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05, error: float = 0.05
) -> DataFrame:
    """Measure every document and decide which to keep.

    A document fails the base rule with fewer than 20 words, or with over 30 percent of its words in
    repeated eight-word windows.  Beyond that it is rejected if one of the rules in ``_shares`` reaches the cutoff of
    its stratum (its language; null is one too).  With probability ``1 - error`` over the labelled
    holdout, the cutoffs reject at most ``max_false_rejection`` of the good documents of every stratum.

    ``labels`` has doc_id and quality (1 good, 0 bad); null or other values are ignored.  A stratum with too
    few labels to guarantee the bound gets no cutoff and only the base rule applies.
    Returns doc_id, lang, the counts of ``text_measures``, base_failed and kept.
    """
    measures = saved(text_measures(documents), "quality")
    bins = {rule: F.floor(F.coalesce(F.least(share, F.lit(1.0)), F.lit(0.0)) * BINS) for rule, share in _shares().items()}
    stratum = F.coalesce(F.concat(F.lit("lang "), F.col("lang")), F.lit("unknown"))
    base_failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    judged = measures.select("*", stratum.alias("stratum"), base_failed.alias("base_failed"), F.create_map(
        *[x for rule, value in bins.items() for x in (F.lit(rule), value)]
    ).alias("bins"))
    good = labels.where("quality IN (0, 1)").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    holdout = judged.where("NOT base_failed").join(good, "doc_id").select(
        "stratum", "good", F.explode("bins").alias("rule", "bin")
    )
    cutoffs = safe_cutoffs(holdout, max_false_rejection, error).groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    )
    broken = F.exists(F.map_keys("cutoffs"), lambda r: F.element_at("bins", r) >= F.element_at("cutoffs", r))
    return judged.join(cutoffs, "stratum", "left").select(
        *measures.columns, "base_failed", (~F.col("base_failed") & ~F.coalesce(broken, F.lit(False))).alias("kept")
    )
