"""Document rates that bring domains to target token shares, with soft domain membership."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.llm.storage import saved
from tallygate.llm.text import words


def domain_posteriors(
    documents: DataFrame, labelled: DataFrame, domains: list[str], sample_rows: int, features: int = 1 << 14
) -> DataFrame:
    """(doc_id, n_tokens, posterior): how likely each document belongs to each of ``domains``.

    A logistic regression over hashed words is fitted on at most ``sample_rows`` rows of ``labelled``
    (doc_id, domain), those with the smallest hash of doc_id.  With labels of fewer than two domains there
    is nothing to tell apart: every document then gets equal shares, or all of the only domain seen.
    """
    index = F.array_position(F.array(*[F.lit(d) for d in domains]), F.col("domain")) - 1
    sample = (
        labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "domain").limit(sample_rows).select("doc_id", index.cast("double").alias("label"))
    )
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", words(F.lower("text")).alias("words"))
    train = saved(texts.join(sample, "doc_id"), "labelled-words")
    seen = [int(r.label) for r in train.select("label").distinct().collect()]
    if len(seen) < 2:
        share = [1.0 if [i] == seen else 0.0 for i in range(len(domains))] if seen else [1 / len(domains)] * len(domains)
        return texts.select("doc_id", F.size("words").alias("n_tokens"), F.array(*map(F.lit, share)).alias("posterior"))
    counts = HashingTF(numFeatures=features, binary=True, inputCol="words", outputCol="features")
    model = Pipeline(stages=[counts, LogisticRegression(family="multinomial", regParam=0.01, maxIter=50)]).fit(train)
    posterior = vector_to_array("probability")
    if max(seen) + 1 < len(domains):
        posterior = F.concat(posterior, F.array_repeat(F.lit(0.0), len(domains) - max(seen) - 1))
    return model.transform(texts).select("doc_id", F.size("words").alias("n_tokens"), posterior.alias("posterior"))


def mixing_rates(
    documents: DataFrame, labelled: DataFrame, targets: dict[str, float], sample_rows: int = 6000, tolerance: float = 1e-4
) -> DataFrame:
    """Find a rate of at least 0 for each document so that expected tokens per domain match ``targets``.

    ``targets`` gives each domain its share of the tokens; the total number of tokens stays.  A document
    counts towards each domain by its posterior.  From rates of 1, projected gradient steps reduce the
    squared distance between the domains' expected and wanted tokens; each step sums one row per domain
    over all documents, and the driver sees only those sums.  The steps end when the distance is within
    ``tolerance`` of all tokens or no longer falls, as when a wanted domain has no tokens at all.

    Rows with a null doc_id are left out; a text without words weighs nothing and still gets a rate.
    Returns doc_id, n_tokens, posterior (in the order of ``targets``) and rate.
    """
    domains = list(targets)
    rows = saved(domain_posteriors(documents, labelled, domains, sample_rows), "posteriors")
    k = len(domains)
    p = [F.get("posterior", F.lit(i)) for i in range(k)]
    share = np.array([targets[d] for d in domains], float) / sum(targets.values())

    def sums(rate: Column) -> tuple[np.ndarray, np.ndarray, float]:
        """Tokens per domain at these rates, their curvature over documents with a rate, and all tokens."""
        live = F.when(rate > 0, F.col("n_tokens")).otherwise(0)
        cells = [F.sum(F.col("n_tokens") * rate * p[i]) for i in range(k)]
        cells += [F.sum(live * p[i] * p[j]) for i in range(k) for j in range(k)]
        found = np.array([x or 0 for x in rows.agg(*cells, F.sum("n_tokens")).first()], float)
        return found[:k], found[k:-1].reshape(k, k), found[-1]

    rate, size = F.lit(1.0), 1.0
    have, curve, total = sums(rate)
    while total and np.abs(share * total - have).sum() > tolerance * total and size > 0.01:
        step = size * np.linalg.pinv(curve, rcond=1e-9) @ (share * total - have)
        moved = F.greatest(F.lit(0.0), rate + sum(float(s) * x for s, x in zip(step, p)))
        now, bend, _ = sums(moved)
        if np.abs(share * total - now).sum() < 0.999 * np.abs(share * total - have).sum():
            rate, have, curve = moved, now, bend
        else:
            size /= 2
    return rows.select("doc_id", "n_tokens", "posterior", rate.alias("rate"))


def sampled_copies(rate: Column, key: Column, seed: int = 5) -> Column:
    """Whole copies of a row for its rate: the rate rounded up or down, by a hash of ``key``, to match on average."""
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000)) / 1_000_000
    return F.floor(rate + draw).cast("int")
