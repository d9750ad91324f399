"""Common lines, importance resampling and periodic runs against plain versions, odd rows included."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pytest

from fxloom.llm import lines, periods, queries, resample
from fxloom.session import new_run_dir

# Made-up documents: shared lines in several spellings, null and empty texts, null and repeated ids, an extra column.
DOCS = [
    (1, "Home | About\nfirst text\n\n  home | about\t", 7), (2, "HOME | ABOUT\r\nsecond text", 7), (3, "home | about", 7), (4, "", 7), (5, None, 7),
    (None, "Élan\nélan\nhome | about\n", 7), (6, "Élan\nother", 7), (6, "Élan\nother", 7), (8, "home|about\n \n\x0b", 7), (9, "word " * 30 + "é12 Word", 7),
]
SCHEMA = "doc_id long, text string, tid int"


@pytest.fixture(params=["rows", "empty"])
def docs(spark, request):
    return spark.createDataFrame(DOCS if request.param == "rows" else [], SCHEMA).repartition(3)


def _key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})


@pytest.mark.parametrize("min_chars", [1, 5])
def test_common_lines_are_dropped_as_by_counting(docs, min_chars):
    rows = [(d, (t or "").split("\n")) for d, t, _ in docs.collect()]
    n = Counter(k for _, found in rows for k in {_key(x) for x in found})
    want = []
    for d, found in rows:
        kept = [x for x in found if len(_key(x)) < min_chars or n[_key(x)] < 3]
        want.append((d, len(found), len(found) - len(kept), "\n".join(kept)))
    assert Counter(map(tuple, lines.drop_common_lines(docs, 3, min_chars).collect())) == Counter(want)


def test_a_text_of_very_many_lines(spark):
    many = "\n".join(f"line {i % 40_000}" for i in range(80_000))
    rows = lines.drop_common_lines(spark.createDataFrame([(1, many), (2, many + "\nlast")], "doc_id long, text string"), 2).collect()
    assert {(r["doc_id"], r["n_dropped"], r["text"]) for r in rows} == {(1, 80_000, ""), (2, 80_000, "last")}


def test_buckets_equal_single_checksums():
    r = random.Random(4)
    features = [r.randbytes(r.randrange(1, 40)) for _ in range(500)] + ["naïve".encode(), b"a", b"a"]
    assert resample.feature_buckets(features, 10_000).tolist() == [crc32(f) % 10_000 for f in features]
    assert resample.feature_buckets([], 10_000).tolist() == []


def test_features_are_runs_of_words():
    assert resample.text_features("The É-cat, 2x", 2) == (4, ["the".encode(), "É".encode(), b"cat", b"2x", "the É".encode(), "É cat".encode(), b"cat 2x"])
    assert resample.text_features(None, 3) == (0, [])


@pytest.mark.parametrize("longest", [1, 2])
def test_draws_equal_a_plain_version(spark, longest):
    r = random.Random(9)
    words = ["".join(r.choice("abcdé") for _ in range(r.randint(1, 4))) for _ in range(80)]
    texts = [" ".join(r.choice(words) for _ in range(r.randrange(12))) for _ in range(300)]
    rows = [*enumerate(texts), (300, None), (None, texts[1]), (7, texts[7]), (7, texts[7])]
    target = [(" ".join(words[:20]),), (None,)]
    features = lambda t: resample.text_features(t, longest)
    have, want = Counter(), Counter()
    for _, t in rows:
        have.update(crc32(f) % 50 for f in features(t)[1])
    for (t,) in target:
        want.update(crc32(f) % 50 for f in features(t)[1])
    S, T = have.total(), want.total()
    gain = [floor(1000 * log((want[b] + 1) * (S + 50) / ((have[b] + 1) * (T + 50)))) for b in range(50)]
    expected = []
    for d, t in rows:
        n, found = features(t)
        weight = sum(gain[crc32(f) % 50] for f in found)
        expected.append((n >= 5, weight + resample.noise(d, 1), d, len(found), weight))
    drawn = sorted((e for e in expected if e[0]), key=lambda e: (-e[1], e[2] is None, e[2] or 0))
    drawn = drawn[: 20 * len(drawn) // 100]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = resample.resample(docs, spark.createDataFrame(target, "text string"), new_run_dir(spark, "t"), 20, longest, 50, 5, 1).collect()
    assert Counter((g["doc_id"], g["n_features"], g["weight"], g["score"]) for g in got) == Counter((d, n, w, s) for _, s, d, n, w in expected)
    ranked = sorted((g for g in got if g["rank"]), key=lambda g: g["rank"])
    assert [g["rank"] for g in ranked] == list(range(1, len(drawn) + 1))
    assert [(g["score"], g["doc_id"]) for g in ranked] == [(s, d) for _, s, d, *_ in drawn]


def test_resampling_empty_tables(spark, docs):
    nothing = spark.createDataFrame([], "text string")
    got = resample.resample(docs, nothing, new_run_dir(spark, "t")).collect()
    assert len(got) == docs.count() and all(g["rank"] is None for g in got)


def test_the_draw_favours_the_target(spark):
    # Half of the made-up texts use the target's words.
    r = random.Random(3)
    alike, other = [f"a{k}" for k in range(50)], [f"b{k}" for k in range(50)]
    rows = [(i, " ".join(r.choice(alike if i % 2 else other) for _ in range(30))) for i in range(400)]
    target = spark.createDataFrame([(" ".join(alike),)] * 20, "text string")
    got = resample.resample(spark.createDataFrame(rows, "doc_id long, text string"), target, new_run_dir(spark, "t")).where("rank is not null").collect()
    assert len(got) == 40 and all(g["doc_id"] % 2 for g in got)


def _all_runs(words, shortest):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(shortest, 2 * q) and j > i:
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, q, b) for (a, b), q in found.items())


def _repetitive(r):
    """Made-up numbers for words: repeats at many periods, inside each other, with single changes."""
    few = r.choice([1, 2, 3, 50])
    words = [r.randrange(few) for _ in range(r.choice([0, 1, 13, 60, 250]))]
    for _ in range(r.randrange(5)):
        a = r.randrange(len(words) + 1)
        b = min(len(words), a + r.randrange(1, 60))
        words = words[:b] + words[a:b] * r.randrange(1, 6) + words[b:]
        if words and r.random() < 0.4:
            words[r.randrange(len(words))] = r.randrange(few)
    return words[:700]


@pytest.mark.parametrize("seed", range(60))
def test_runs_equal_trying_every_period(seed):
    r = random.Random(seed)
    texts = [_repetitive(r) for _ in range(8)]
    shortest = r.choice([1, 12])
    found = periods.find_runs([np.array(t, np.int64) for t in texts], shortest)
    assert [[(a, q, b) for a, b, q in f.tolist()] for f in found] == [_all_runs(t, shortest) for t in texts]


def test_runs_of_fibonacci_words_and_meeting_periods():
    a, b = [0], [0, 1]
    while len(b) < 900:
        a, b = b, b + a
    meeting = [0, 1] * 40 + [0] + [0, 1] * 40 + [0] + [0, 1] * 40
    for text in (b, meeting, [5] * 300):
        (found,) = periods.find_runs([np.array(text, np.int64)])
        assert [(a, q, b) for a, b, q in found.tolist()] == _all_runs(text, 12)


def test_repeats_collapse_to_their_first_period(spark):
    song = "la di da"
    rows = [(1, f"intro {' '.join([song] * 5)}  end"), (2, None), (None, "one\ttwo"), (3, " ".join([song] * 3)), (4, "x " * 13)]
    got = {r["doc_id"]: r for r in periods.collapse_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(x) for x in got[1]["runs"]] == [(1, 15, 3)] and got[1]["text"] == "intro la di da end"
    assert (got[2]["n_words"], got[2]["text"], got[2]["runs"]) == (0, "", [])
    assert got[None]["text"] == "one two"
    assert got[3]["runs"] == []  # nine words are too few
    assert got[4]["text"] == "x" and [tuple(x) for x in got[4]["runs"]] == [(0, 13, 1)]


def test_digests_of_runs(spark):
    rows = [(1, "a b c d e f " * 3), (2, "none")]
    got = {r["doc_id"]: r for r in queries.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(got[1])[1:6] == (1, 0, 18, 6, 3000)
    assert got[1]["runs_sha256"] == sha256(b"0,18,6\n").hexdigest() and got[1]["collapsed_sha256"] == sha256(b"a b c d e f").hexdigest()
    assert tuple(got[2])[1:6] == (0, None, None, None, None) and got[2]["runs_sha256"] == sha256(b"").hexdigest()
    assert queries.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
