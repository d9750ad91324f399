"""Quality rules: base signals of each text, and its distance from how its language looks.

A document passes when it is long enough, does not repeat itself, and its character classes
and common words are distributed like those of some language of the corpus. The distance is
Jensen-Shannon's (base 2, from 0 to 1), against references summed over all documents of a
language that pass the base rules. How far a text may be follows from how far the language's
own documents of about its length are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\v\f\r"

#: Character classes, by byte: lower case, upper case, digits, white space, sentence marks,
#: symbols, control bytes, and lead bytes of other letters (later bytes of a letter don't count).
_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", WHITE, ".,;:'\"()?-", "!#*$%&|<>=+/\\_@~^`[]{}")
_CLASS_OF = np.full(256, 6)
for _k, _chars in enumerate(_CLASSES):
    _CLASS_OF[[ord(c) for c in _chars]] = _k
_CLASS_OF[128:192], _CLASS_OF[192:] = 8, 7
N_CLASSES = 8

#: Words of each language whose share its texts are compared by.
COMMON_WORDS = 20
#: Of both histograms, how many widths of the middle half a distance may lie above it. One
#: number or key in a text moves its character classes far, so their fence is the wider one.
FENCES = {"classes": 7.0, "common": 1.5}
#: Documents from which the spread of distances is known.
LEAST = 30
#: Length classes, two for each doubling from 50 words on; the last has all longer texts.
LENGTHS = 24

SIGNALS = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, classes array<double>, common array<double>"


def repeated_words(ids: np.ndarray) -> int:
    """Words in windows of three that occur more than once, the first occurrence included."""
    if len(ids) < 4:
        return 0
    top = int(ids.max()) + 1
    pairs = ids[:-1] * top + ids[1:]
    if top >= 1 << 21:  # three ids would not fit one number
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, n = np.unique(pairs[:-1] * top + ids[2:], return_inverse=True, return_counts=True)
    twice = n[window] > 1
    covered = np.zeros(len(ids), bool)
    for k in range(3):
        covered[k : k + len(twice)] |= twice
    return int(covered.sum())


def common_words(docs: DataFrame, each: int = COMMON_WORDS) -> list[str]:
    """The words that most documents of each language hold, `each` of them, in lower case.

    All documents with a language count, each once for a word, so that one text full of a word
    does not make it common. Ties go to the word that sorts first. Tasks count their own
    documents first, and the driver gets `each` words for a language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for code, lang in enumerate(langs.dictionary):
                words = pc.ascii_split_whitespace(pc.utf8_lower(batch.column(1).filter(pc.equal(langs.indices, code))))
                spelled = words.flatten().dictionary_encode()
                n = len(spelled.dictionary)
                if n:
                    held = np.unique(pc.list_parent_indices(words).to_numpy().astype(np.int64) * n + spelled.indices.to_numpy())
                    counts = np.bincount(held % n, minlength=n)
                    yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * n), spelled.dictionary, pa.array(counts)], ["lang", "word", "n"])

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(F.col("lang").cast("string"), F.col("text").cast("string"))
    counted = known.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    # Spark keeps the first rows of each language in every task before they meet.
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    best = counted.where(F.col("word").rlike(r"\p{L}")).withColumn("place", place).where(F.col("place") <= each)
    return sorted({r["word"] for r in best.select("word").collect()})


def _signals(text: str | None, common_forms: list[set[bytes]]) -> tuple:
    text = text or ""
    raw = text.encode()
    words = raw.split()
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)
    lines = [x for x in text.split("\n") if x.strip(WHITE)]
    classes = np.bincount(_CLASS_OF, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), 9)[:N_CLASSES]
    times = np.bincount(ids, minlength=1)
    common = [sum(int(times[seen[f]]) for f in forms if f in seen) for forms in common_forms]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(ids),
        classes.tolist(),
        [*common, len(words) - sum(common)],
    )


def text_signals(docs: DataFrame) -> DataFrame:
    """The base signals and the two histograms of every whole text; a null text has no words."""
    forms = [{w.encode(), w.capitalize().encode()} for w in common_words(docs)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [pa.array(c) for c in zip(*(_signals(t.as_py(), forms) for t in batch.column(2)), strict=True)]
                found[5:] = [c.cast(pa.list_(pa.float64())) for c in found[5:]]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *found], [c.split()[0] for c in SIGNALS.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(run, SIGNALS)


def base_failed(min_words: int = 50) -> F.Column:
    """Too few words, or over half of them in repeated windows."""
    return (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of p from q; rows of zeros are at 1."""
    p = p / np.maximum(p.sum(axis=1, keepdims=True), 1e-300)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=1) + np.where(q > 0, q * np.log2(q / m), 0).sum(axis=1)
    return np.where(p.any(axis=1), np.sqrt(np.clip(gain / 2, 0, 1)), 1.0)


def _length_class(n_words: np.ndarray) -> np.ndarray:
    return np.clip(2 * np.log2(np.maximum(n_words, 1) / 50), 0, LENGTHS - 1).astype(np.int64)


def language_references(signals: DataFrame) -> dict[str, dict[str, np.ndarray]]:
    """The summed histograms of each language's documents that pass the base rules.

    The sums take one row for each language and bin to the driver. Equal documents count once.
    """
    good = signals.where(~base_failed() & F.col("lang").isNotNull()).select("lang", "classes", "common").distinct()
    sums = [
        good.select("lang", F.lit(kind).alias("kind"), F.posexplode(F.transform(kind, lambda n: n / F.aggregate(kind, F.lit(0.0), lambda a, b: a + b))))
        for kind in FENCES
    ]
    out: dict[str, dict[str, list[float]]] = defaultdict(lambda: {kind: [] for kind in FENCES})
    for r in sorted(sums[0].unionByName(sums[1]).groupBy("lang", "kind", "pos").agg(F.sum("col").alias("n")).collect()):
        out[r["lang"]][r["kind"]].append(r["n"])
    return {lang: {k: np.array(v) / sum(v) for k, v in x.items()} for lang, x in out.items()}


def _histograms(batch: pa.RecordBatch, kind: str) -> np.ndarray:
    return batch.column(kind).flatten().to_numpy().reshape(batch.num_rows, -1)


def distance_limits(signals: DataFrame, references: dict[str, dict[str, np.ndarray]]) -> dict[str, dict[str, np.ndarray]]:
    """How far a text of each length (`_length_class`) may be from its language.

    A limit lies `FENCES` times the middle half's width above the third quartile of the
    distances of the language's own documents of that length. Equal documents count once.
    Lengths of fewer than `LEAST` documents take the limit of the next shorter one or, below
    the shortest, of the next longer one, widened as chance does: by the root of the ratio of
    lengths. A language without any length of `LEAST` documents takes the limits of all
    languages' documents together, from as many as there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                langs, far = np.array(batch.column("lang").to_pylist(), object), np.zeros((2, batch.num_rows))
                for row, kind in zip(far, FENCES, strict=True):
                    h = _histograms(batch, kind)
                    for lang in set(langs):
                        row[langs == lang] = js_distance(h[langs == lang], references[lang][kind])
                yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(_length_class(batch.column("n_words").to_numpy())), *map(pa.array, far)], ["lang", "length", *FENCES])

    own = signals.where(~base_failed() & F.col("lang").isin(*references)).select("lang", "n_words", *FENCES)
    # Rounded, the different distances of a group are few, so its exact quartiles need little memory.
    quartiles = [F.percentile(F.round(kind, 3), F.array(F.lit(0.25), F.lit(0.75))).alias(kind) for kind in FENCES]
    far = own.mapInArrow(run, "lang string, length long, classes double, common double").distinct()
    far = far.unionByName(far.withColumn("lang", F.lit(None).cast("string")))
    known: dict[str | None, dict[int, dict[str, list[float]]]] = defaultdict(dict)
    for r in far.groupBy("lang", "length").agg(F.count("*").alias("n"), *quartiles).collect():
        known[r["lang"]][r["length"]] = r.asDict()
    enough = {lang: {k: r for k, r in lengths.items() if r["n"] >= LEAST} for lang, lengths in known.items()}
    out = {}
    for lang in references:
        lengths = enough.get(lang) or enough[None] or known[None]
        first = min(lengths)
        out[lang] = {kind: np.empty(LENGTHS) for kind in FENCES}
        for kind, fence in FENCES.items():
            for k in range(LENGTHS):
                low, high = lengths[max((x for x in lengths if x <= k), default=first)][kind]
                out[lang][kind][k] = (high + fence * (high - low) + 0.001) * 2 ** (max(0, first - k) / 4)
    return out


def compare(signals: DataFrame, references: dict[str, dict[str, np.ndarray]], limits: dict[str, dict[str, np.ndarray]]) -> DataFrame:
    """Signals with both distances from the language that a text fits best, and whether it is `near` it.

    When no document of any language passes the base rules, none is judged by distance.
    """
    langs = list(limits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            far, near = np.zeros((2, batch.num_rows)), np.ones(batch.num_rows, bool)
            if langs:
                length = _length_class(batch.column("n_words").to_numpy())
                each = np.array([[js_distance(_histograms(batch, kind), references[x][kind]) for x in langs] for kind in FENCES])
                excess = (each / [[limits[x][kind][length] for x in langs] for kind in FENCES]).max(axis=0)
                best, rows = excess.argmin(axis=0), np.arange(batch.num_rows)
                far, near = each[:, best, rows], excess[best, rows] <= 1
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, far), pa.array(near)], [*batch.schema.names, "class_distance", "common_distance", "near"])

    return signals.select(*(c.split()[0] for c in SIGNALS.split(", "))).mapInArrow(run, f"{SIGNALS}, class_distance double, common_distance double, near boolean")


def judge(signals: DataFrame) -> DataFrame:
    """Signals with `base_failed`, both distances and `kept`.

    `signals` must be staged: it is read several times. References and limits are taken
    twice, the second time without the documents that the first rejects, as those draw
    their language's reference towards them.
    """
    references = language_references(signals)
    limits = distance_limits(signals, references)
    if limits:
        references = references | language_references(compare(signals, references, limits).where("near"))
        limits = distance_limits(signals, references)
    judged = compare(signals, references, limits).withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("near")).drop("lang", "classes", "common", "near")
