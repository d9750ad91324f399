"""Document quality from its own text and from the site and section that it comes from.

A logistic classifier gives each document's evidence, from the words and style marks whose
presence differs clearly between good and poor labelled documents. Each site's share of
good documents is then estimated from its documents' evidence and drawn towards the
corpus's share, and each section's towards its site's: the fewer documents, the more. How
strongly follows from how much the sites differ. The section's share is the prior of its
documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.llm.skew import spread_join

#: Labelled documents that the classifier is fitted on, chosen by a hash of their doc_id.
MOST_LABELLED = 20_000
#: Names, unlike any word, that count all documents and hold the constant weight.
EVERY, CONSTANT = "  ", " constant"


def features(text: str | None) -> set[str]:
    """The different lower-case words of a text, and marks of its style."""
    text = text or ""
    words = text.lower().split()
    out = {w.strip(".,;:!?") for w in words}
    size = max(1, len(text))
    out.add(f" words {len(words).bit_length()}")
    out.add(f" different {10 * len(out) // max(1, len(words))}")
    out.add(f" upper {10 * sum(map(str.isupper, text)) // size}")
    out.add(f" symbols {min(9, 50 * sum(map(text.count, '#*$%&|!')) // size)}")
    return out


def fit(rows: list[np.ndarray], good: np.ndarray, n: int, rounds: int = 200, ridge: float = 0.3) -> np.ndarray:
    """Weights of n features and, last, the constant, by logistic regression with Nesterov steps.

    The loss bends along all features at once no more than a quarter of each one's documents times
    the most features in a document; steps that keep to this bound cannot overshoot.
    """
    of = np.repeat(np.arange(len(rows)), [len(r) + 1 for r in rows])
    which = np.concatenate([np.append(r, n) for r in rows]).astype(np.int64)
    size = np.bincount(of, minlength=len(rows)).max()
    weights, ahead, step = np.zeros(n + 1), np.zeros(n + 1), 1 / (size * np.bincount(which, minlength=n + 1) / 4 + ridge)
    for k in range(rounds):
        off = good - 1 / (1 + np.exp(-np.clip(np.bincount(of, ahead[which]), -30, 30)))
        moved = ahead + step * (np.bincount(which, off[of], n + 1) - ridge * ahead)
        ahead, weights = moved + k / (k + 3) * (moved - weights), moved
    return weights


def sample_labels(labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """At most `most` rows of labels (doc_id, good), spread evenly over doc_id; small enough to broadcast."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("good").isin(0, 1)).groupBy("doc_id").agg(F.min("good").alias("good"))
    return F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def learn(labelled: DataFrame, least_docs: int = 5, clear: float = 3.0) -> tuple[dict[str, float], float]:
    """The weight of each telling feature, and the share of good documents.

    `labelled` has text and good (0 or 1), at most `MOST_LABELLED` rows (`sample_labels`).
    Features stay when at least `least_docs` documents have them and their log-odds are
    `clear` standard errors away from 0; the weights of those are fitted together. Without
    both kinds of label there are no weights.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, good in zip(batch.column(0), batch.column(1), strict=True):
                seen[good.as_py()].update([*features(text.as_py()), EVERY])
            if max(map(len, seen)) > 300_000:
                yield from flush(seen)
                seen = (Counter(), Counter())
        yield from flush(seen)

    def flush(seen: tuple[Counter, Counter]) -> Iterator[pa.RecordBatch]:
        for good, n in enumerate(seen):
            yield pa.RecordBatch.from_arrays([pa.array(n, pa.string()), pa.array([good] * len(n), pa.int32()), pa.array(n.values(), pa.int64())], ["f", "good", "n"])

    known = labelled.where(F.col("text").isNotNull() & F.col("good").isin(0, 1)).select("text", F.col("good").cast("int"))
    table = known.mapInArrow(run, "f string, good int, n long").groupBy("f").agg(
        F.sum(F.when(F.col("good") == 1, F.col("n")).otherwise(0)).alias("g"), F.sum(F.when(F.col("good") == 0, F.col("n")).otherwise(0)).alias("b")
    )
    all_docs = table.where("f = '  '").collect()
    good, poor = (all_docs[0]["g"], all_docs[0]["b"]) if all_docs else (0, 0)
    odds = F.log((F.col("g") + 0.5) / (good + 1)) - F.log((F.col("b") + 0.5) / (poor + 1))
    error = F.sqrt(1 / (F.col("g") + 0.5) + 1 / (F.col("b") + 0.5))
    told = table.where((F.col("g") + F.col("b") >= least_docs) & (F.col("f") != EVERY)).select("f", odds.alias("odds"), F.abs(odds / error).alias("z"))
    kept = told.where(F.col("z") >= clear).orderBy("f").collect()  # no more than the sample's words
    place = {r["f"]: k for k, r in enumerate(kept)}
    share = (good + 1) / (good + poor + 2)
    if not (good and poor and place):
        return {}, share

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(map(place.__getitem__, place.keys() & features(t.as_py()))) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)], ["found", "good"])

    rows = known.mapInArrow(present, "found array<int>, good int").toArrow()
    weights = fit([np.array(r, np.int64) for r in rows["found"].to_pylist()], rows["good"].to_numpy(), len(place))
    # The constant holds the prior, which a document's site will give, and what lies beyond it.
    return {f: float(weights[k]) for f, k in place.items()} | {CONSTANT: float(weights[-1] - np.log(share / (1 - share)))}, share


def evidence(docs: DataFrame, odds: dict[str, float], keys: list[str]) -> DataFrame:
    """doc_id, the key columns and the summed log-odds of each whole text's features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sum(map(odds.__getitem__, odds.keys() & (features(t.as_py()) | {CONSTANT}))) for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.float64())], [*batch.schema.names[:-1], "evidence"])

    rows = docs.select(F.col("doc_id").cast("long"), *(F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"_{k}") for k in keys), F.col("text").cast("string"))
    return rows.mapInArrow(run, ", ".join(["doc_id long", *(f"_{k} string" for k in keys), "evidence double"]))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def combine(found: DataFrame, keys: list[str], share: float) -> DataFrame:
    """Posterior of every document from staged `evidence`: doc_id, evidence, prior, score.

    `keys` go from the widest group to the narrowest. A null key is a group of its own.
    """
    start = float(np.log(share / (1 - share)))
    rows = found.withColumn("_p", 1 / (1 + F.exp(-F.greatest(F.least(F.col("evidence") + start, F.lit(30.0)), F.lit(-30.0)))))
    priors, above = None, None
    for depth in range(1, len(keys) + 1):
        names = [f"_{k}" for k in keys[:depth]]
        groups = rows.groupBy(*names).agg(F.count("*").alias("_n"), F.sum("_p").alias("_good"))
        groups = groups.withColumn("_above", F.lit(float(share))) if above is None else groups.join(above, names[:-1])
        # Method of moments: how far groups differ beyond what chance explains.
        off = F.col("_good") / F.col("_n") - F.col("_above")
        chance = F.col("_above") * (1 - F.col("_above"))
        m = groups.agg(F.sum(F.col("_n") * off * off).alias("off"), F.sum(chance).alias("chance"), F.sum(F.col("_n")).alias("n"), F.avg(chance).alias("each")).first()
        between = max(0.0, (m["off"] or 0) - (m["chance"] or 0)) / max(1, m["n"] or 0)
        strength = min(1e6, max(1.0, (m["each"] or 0) / between - 1)) if between else 1e6
        priors = groups.select(*names, ((F.col("_good") + strength * F.col("_above")) / (F.col("_n") + strength)).alias("prior"))
        above = priors.withColumnRenamed("prior", "_above")
    joined = spread_join(rows, priors, [f"_{k}" for k in keys])
    prior = F.greatest(F.least(F.col("prior"), F.lit(0.999)), F.lit(0.001))
    return joined.select("doc_id", "evidence", prior.alias("prior"), (1 / (1 + F.exp(-(F.col("evidence") + _logit(prior))))).alias("score"))
