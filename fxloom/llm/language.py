"""Languages of a text as a mixture, inferred by expectation-maximisation.

Each language is a distribution over hashed letter trigrams, counted over all training
texts. A document's trigrams are taken as drawn from a mixture of languages. The
proportions come from expectation-maximisation, and the set of languages is the one whose
likelihood, less a penalty for each language, is highest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BITS = 13
UNKNOWN = "und"

#: Lower case for A to Z, a space for other bytes below 128; bytes of other letters stay.
_FOLD = bytes(c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the hashed byte trigrams of a text whose middle byte belongs to a word."""
    raw = np.frombuffer(f" {text.lower()} ".encode().translate(_FOLD), np.uint8).astype(np.uint32)
    code = (raw[:-2] << np.uint32(16)) | (raw[1:-1] << np.uint32(8)) | raw[2:]
    code = (code * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    return np.bincount(code[raw[1:-1] != 32], minlength=1 << BITS)


def has_letters(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of `docs` (text, lang) and the trigram distribution of each, as columns.

    All rows with a text and a language count. What reaches the driver is a count for each
    language and hash: its size does not depend on the documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                total[lang] = total.get(lang := lang.as_py(), 0) + trigram_counts(text.as_py())
        for lang, n in total.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(n[used])], ["lang", "gram", "n"])

    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    rows = known.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(rows["lang"].unique())
    counts = np.full((1 << BITS, len(langs)), 0.5)
    counts[rows["gram"].to_numpy(int), np.searchsorted(langs, rows["lang"])] += rows["n"].to_numpy(float)
    return langs, counts / counts.sum(axis=0)


def mixture(grams: np.ndarray, model: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Proportions of the model's columns in a text, and the text's log-likelihood."""
    used = np.flatnonzero(grams)
    n, like = grams[used].astype(float), model[used]
    share = np.full(model.shape[1], 1 / model.shape[1])
    for _ in range(rounds if model.shape[1] > 1 else 0):
        share *= (n / (like @ share)) @ like / n.sum()
    return share, float(n @ np.log(like @ share))


def infer(text: str | None, langs: list[str], model: np.ndarray, penalty: float = 4.0) -> tuple[str, float, dict[str, float]]:
    """The main language of a text, its proportion, and the proportions of all chosen ones.

    From the language with the greatest share in the full mixture on, the next ones join for
    as long as the penalised likelihood grows. The penalty of a language is `penalty` times the log of the text's
    trigrams. Without letters or languages the answer is `und`, 0 and no proportions.
    """
    if not langs or not has_letters(text):
        return UNKNOWN, 0.0, {}
    grams = trigram_counts(text)
    cost = penalty * np.log(max(2, grams.sum()))
    share, _ = mixture(grams, model)
    order = np.argsort(-share, kind="stable")
    best = (-np.inf, order[:1], np.ones(1))
    for k in range(1, len(langs) + 1):
        share, like = mixture(grams, model[:, order[:k]])
        if like - k * cost <= best[0]:
            break
        best = (like - k * cost, order[:k], share)
    found = {langs[i]: float(min(1.0, s)) for i, s in zip(best[1], best[2], strict=True)}
    top = max(found, key=found.get)
    return top, found[top], found


def identify(docs: DataFrame, langs: list[str], model: np.ndarray, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns `keep` of docs with lang_pred, score and all proportions, from the whole text alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [infer(t.as_py(), langs, model) for t in batch.column(batch.num_columns - 1)]
            columns = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            columns.append(pa.array([list(x[2].items()) for x in found], pa.map_(pa.string(), pa.float64())))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], "lang_pred", "score", "mixture"])

    rows = docs.select(*keep, F.col("text").cast("string"))
    found = StructType.fromDDL("lang_pred string, score double, mixture map<string,double>")
    return rows.mapInArrow(run, StructType([*docs.select(*keep).schema.fields, *found.fields]))
