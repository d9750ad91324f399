"""The operators on small tables with nulls, empty and repeated rows, and on empty tables."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from fxloom.llm import chat, decontaminate, language, packing, quality, rules, simhash, substrings, token_files, warc
from fxloom.llm.tokens import tokenizer_path, word_ids
from fxloom.session import new_run_dir

R = random.Random(11)
WORDS = ["".join(R.choice("abcdefghij") for _ in range(R.randint(2, 8))) for _ in range(600)]
LONG = " ".join(R.choice(WORDS) for _ in range(200))
# Made-up documents: copies, a shared passage, an edited copy, empty and null texts, a null id, an extra column.
DOCS = [
    (1, LONG, "en", "x"), (2, LONG, "en", "x"), (3, "head " + LONG[100:700] + " tail", None, "x"), (4, "", "en", None), (5, None, None, None),
    (None, "short one", "en", "y"), (7, LONG.replace(WORDS[0], "zz", 1) + " end", "en", "y"), (8, "é" * 900, "fr", "y"), (9, "12 34 !!", "en", "y"), (9, "12 34 !!", "en", "y"),
]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(params=["rows", "empty"])
def docs(spark, request):
    return spark.createDataFrame(DOCS if request.param == "rows" else [], SCHEMA).repartition(3)


def test_repeats_are_removed_as_by_counting(spark, docs):
    got = substrings.remove_repeats(docs, new_run_dir(spark, "t")).collect()
    raws = [(r["text"] or "").encode() for r in docs.collect()]
    n = Counter(r[i : i + 400] for r in raws for i in range(len(r) - 399))
    want = []
    for raw in raws:
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 399):
            gone[i : i + 400] |= n[raw[i : i + 400]] > 1
        want.append((len(raw), int(gone.sum()), sha256(np.frombuffer(raw, np.uint8)[~gone].tobytes()).hexdigest()))
    assert Counter((r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in got) == Counter(want)


def test_crowded_anchors_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(substrings, "CROWD", 1)
    docs = spark.createDataFrame(DOCS, SCHEMA)
    crowded = substrings.remove_repeats(docs, new_run_dir(spark, "t")).collect()
    monkeypatch.undo()
    assert Counter(crowded) == Counter(substrings.remove_repeats(docs, new_run_dir(spark, "t")).collect())


def test_near_duplicates_equal_comparing_all(spark, docs):
    rows = {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs, new_run_dir(spark, "t")).collect()}
    bits = [(d, simhash.fingerprint(t)) for d, t, *_ in docs.collect()]
    group = list(range(len(bits)))
    for _ in bits:
        group = [min(group[j] for j in range(len(bits)) if (bits[i][1] ^ bits[j][1]).bit_count() <= 4) for i in range(len(bits))]
    least = {g: min((d for (d, _), h in zip(bits, group, strict=True) if h == g and d is not None), default=None) for g in group}
    assert rows == {(d, f"{b:016x}", least[g]) for (d, b), g in zip(bits, group, strict=True)}


def test_packing_and_token_files_hold_every_id(spark, docs):
    encode, capacity = word_ids(tokenizer_path()).encode, 64
    want = sorted(((d, encode(t) + b"\1\0\0\0") for d, t, *_ in docs.collect()), key=lambda x: (x[0] is not None, x[0], x[1]))
    folder = new_run_dir(spark, "t")
    packing.cut_documents(docs, tokenizer_path(), capacity).write.parquet(f"{folder}/p")
    rows = packing.pack(spark.read.parquet(f"{folder}/p"), capacity).collect()
    assert sum(r["length"] for r in rows) == sum(len(x) // 4 for _, x in want)
    places = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert places[r["sequence_id"]] == r["offset"]
        places[r["sequence_id"]] += r["length"]
    assert max(places.values(), default=0) <= capacity

    folder = new_run_dir(spark, "t")
    got = token_files.read_files(spark, folder, token_files.write_token_files(docs, folder, tokenizer_path())).collect()
    got.sort(key=lambda r: r["start"])
    assert sorted((bytes(r["ids"]) for r in got)) == sorted(x for _, x in want)
    assert [r["doc_id"] for r in got] == [d for d, _ in want]
    assert all(r["ids_crc32"] == crc32(r["ids"]) for r in got)


def test_archives_round_trip(spark):
    # Made-up pages.
    big = "<p>same</p>" * 20
    pages = [(3, "http://a/ b", big), (1, None, big), (2, "u", "tiny"), (4, "u", "tiny"), (5, "u", None), (None, "u", big), (6, "u", "é" * 80)]
    folder = new_run_dir(spark, "t")
    marked = warc.mark_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r["page_id"]: r for r in warc.read_archives(spark, folder, warc.write_archives(marked, folder)).collect()}
    for page, _, html in pages:
        raw = (html or "").encode()
        first = 1 if html == big and page != 1 else None
        r = got[page]
        assert (r["payload_bytes"], r["payload_digest"], r["refers_to"]) == (len(raw), sha256(raw).hexdigest(), first)
        assert r["payload"] == (None if first else raw)
    none = warc.mark_revisits(spark.createDataFrame([], "page_id long, url string, html string"))
    assert warc.read_archives(spark, folder, warc.write_archives(none, new_run_dir(spark, "t"))).count() == 0


def test_languages_rules_and_quality_take_odd_rows(spark, docs):
    n = docs.count()
    found = language.identify(docs, *language.learn(docs)).collect()
    assert len(found) == n and {r["lang_pred"] for r in found if r["doc_id"] in (4, 5, 9)} <= {"und"}
    folder = new_run_dir(spark, "t")
    rules.text_signals(docs).write.parquet(f"{folder}/s")
    judged = rules.judge(spark.read.parquet(f"{folder}/s")).collect()
    assert len(judged) == n and not any(r["kept"] for r in judged if r["n_words"] < 50)
    quality.evidence(docs, {}, ["source", "lang"]).write.parquet(f"{folder}/e")
    scored = quality.combine(spark.read.parquet(f"{folder}/e"), ["source", "lang"], 0.8).collect()
    assert len(scored) == n and all(0 < r["score"] < 1 for r in scored)


def test_texts_without_normal_word_use_are_rejected(spark):
    # Made-up texts: every sixth word is a common one, but none in the odd text.
    r = random.Random(5)
    common = "the of and to in is it that was for on with as by at from or be are this".split()
    texts = [" ".join(r.choice(common if r.random() < 1 / 6 else WORDS) for _ in range(r.randint(300, 390))) for _ in range(80)]
    odd = " ".join(r.choice(WORDS) for _ in range(350))
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate([*texts, odd])], "doc_id long, text string, lang string")
    folder = new_run_dir(spark, "t")
    rules.text_signals(docs).write.parquet(f"{folder}/s")
    kept = {r["doc_id"] for r in rules.judge(spark.read.parquet(f"{folder}/s")).where("kept").collect()}
    assert 80 not in kept and len(kept) >= 76


def test_common_words_are_those_of_most_documents(spark):
    # Made-up texts: one is full of a word that no other has, some words are capitals or signs.
    rows = [("a", "Der Hund | der 1"), ("a", "der  hund | 1"), ("a", "zu " * 99), ("a", "\n DER | 1\t"), ("b", "Été où"), ("b", "été"), ("b", None), (None, "x x"), ("c", "")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert rules.common_words(docs, 1) == ["der", "été"]
    assert rules.common_words(docs, 2) == ["der", "hund", "où", "été"]
    assert rules.common_words(docs.limit(0)) == []


def test_the_classifier_learns_what_sets_good_texts_apart(spark):
    # Made-up texts of the same words, but poor ones also hold "win" and "cash"; every tenth label is wrong.
    r = random.Random(11)
    rows = []
    for k in range(600):
        good = k % 2
        words = [r.choice(WORDS) for _ in range(80)] + ([] if good else ["win", "cash"])
        r.shuffle(words)
        rows.append((k, " ".join(words), good if k % 20 > 1 else 1 - good, good, "s", "en"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int, truth int, source string, lang string")
    odds, share = quality.learn(docs.where("doc_id < 400"))
    assert odds["win"] < -0.5 and odds["cash"] < -0.5 and 0.45 < share < 0.55
    folder = new_run_dir(spark, "t")
    quality.evidence(docs.where("doc_id >= 400"), odds, ["source", "lang"]).write.parquet(f"{folder}/e")
    scored = quality.combine(spark.read.parquet(f"{folder}/e"), ["source", "lang"], share).collect()
    assert sum((x["score"] >= 0.5) == (x["doc_id"] % 2 == 1) for x in scored) >= 190


def test_held_out_languages_and_leaks_on_sample_tables(spark, sf001):
    from fxloom.llm import queries

    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    held = queries.identify_languages(spark, sf001).where("held_out").join(docs, "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in held]) > 0.97
    items = {r["item_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    want = {(r["doc_id"], k) for r in docs.collect() for k, t in items.items() if t in r["text"]}
    got = {(r["doc_id"], r["item_id"]) for r in queries.leaked_benchmark_items(spark, sf001).collect()}
    assert want and want <= got
    assert decontaminate.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_chats_end_up_legal_across_tasks(spark):
    # Made-up conversations: one over many tasks, odd roles, null keys.
    roles = ["user", "assistant", "user", "user", "bot", None, "system", "assistant"]
    turns = [(1, t, R.choice(roles), f"t{t}") for t in range(300)] + [(2, 0, "assistant", None), (None, None, None, "x"), (3, 1, "user", "a"), (3, 1, "user", "a")]
    got = chat.repair(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)).collect()
    for conv in (1, 2, 3, None):
        rows = sorted((r for r in got if r["conv_id"] == conv), key=lambda r: r["place"])
        text = "".join(r["rendered"] for r in rows)
        order = [x.split("\n")[0] for x in text.split("<|im_start|>")[1:]]
        order = order[1:] if order[0] == "system" else order
        assert order == ["user", "assistant"] * (len(order) // 2) and text.count("<|im_end|>\n") == text.count("<|im_start|>")
        assert [r["text"] for r in rows if "insert" not in r["repair"]] == [t[3] or "" for t in turns if t[0] == conv]
    assert chat.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


@pytest.fixture
def corpus(spark, tmp_path):
    """Runs the pipeline over 40 made-up documents and others; gives the doc_ids and numbers of tokens that are left."""
    r = random.Random(3)
    texts = [" ".join(r.choice(WORDS) for _ in range(200)) for _ in range(44)]

    def run(others):
        rows = [(k, t, "en", "x", len(t)) for k, t in [*enumerate(texts[:40]), *others]]
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame([(1, texts[42]), (2, texts[43])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        left = Counter()
        for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
            left[row["doc_id"]] += row["length"]
        return left

    encode = word_ids(tokenizer_path()).encode
    return texts, run, lambda *found: sum(len(encode(t)) // 4 + 1 for t in found)


def test_pipeline_keeps_one_of_repeated_rows_and_copies_without_id(corpus):
    texts, run, tokens = corpus
    # Row 0 is delivered twice, text 1 again without an id, text 40 twice without any; text 41 shares the id of a copy.
    left = run([(0, texts[0]), (None, texts[1]), (None, texts[40]), (None, texts[40]), (50, texts[2]), (50, texts[41])])
    assert left == {k: tokens(texts[k]) for k in range(40)} | {None: tokens(texts[40]), 50: tokens(texts[41])}


def test_pipeline_drops_leaks_without_id_and_no_others(corpus):
    texts, run, tokens = corpus
    # Texts 42 and 43 are the benchmark's: one leaked without an id, one under the id of row 0.
    left = run([(None, texts[40] + " " + texts[42]), (0, texts[43] + " " + texts[41])])
    assert left == {k: tokens(texts[k]) for k in range(40)}


CLASHING = ("score", "mixture", "lang_pred", "_text", "size", "tid", "kept", "n_removed", "_sha", "rest", "row", "doc", "_file", "_row", "bits", "at")


def test_stages_take_columns_of_any_name(spark, tmp_path):
    rows = [(k, " ".join(R.choice(WORDS) for _ in range(90)), "en", "x", 5, *range(len(CLASHING))) for k in range(12)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` int" for c in CLASHING)
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
        assert {tuple(r)[5:] for r in docs.collect()} == {tuple(range(len(CLASHING)))} and docs.count() == 12
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == 12


def test_passages_of_over_50_words_are_cut_and_shorter_ones_stay(spark, tmp_path):
    r = random.Random(8)
    prose = lambda n: " ".join(r.choice(WORDS) for _ in range(n))
    long, short = prose(52), prose(40)
    texts = [f"{prose(60)} {long} {prose(60)}", f"{prose(30)} {long} {prose(30)}", f"{prose(60)} {short} {prose(60)}", f"{short} {prose(60)}", prose(80)]
    docs = spark.createDataFrame([(k, t, "en", "x", len(t)) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    left = {d["doc_id"]: d for d in corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path)).collect()}
    assert all(long[20:-20] not in left[k]["text"] and len(left[k]["text"].split()) <= len(texts[k].split()) - 50 for k in (0, 1))
    assert [left[k]["text"] for k in (2, 3, 4)] == texts[2:] and left[0]["n_chars"] == len(left[0]["text"])


@pytest.mark.parametrize("width", [17, 60, 200])
def test_shorter_strings_are_removed_as_by_counting(spark, width):
    r = random.Random(width)
    part = "".join(r.choice("abcdefgh ") for _ in range(2 * width))
    texts = [part, part[: width + 3] + "é!", "zz" + part[5 : width + 5], "y" * (3 * width), part[:width], "q" + part[: width - 1]]
    n = Counter(t.encode()[i : i + width] for t in texts for i in range(len(t.encode()) - width + 1))
    got = {x["k"]: x for x in substrings.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "k int, text string"), new_run_dir(spark, "t"), width).collect()}
    for k, t in enumerate(texts):
        gone = np.zeros(len(t.encode()), bool)
        for i in range(len(gone) - width + 1):
            gone[i : i + width] |= n[t.encode()[i : i + width]] > 1
        assert got[k]["n_removed"] == gone.sum()


def test_store_addresses():
    from fxloom.llm.files import arrow_uri

    assert arrow_uri("s3a://bucket/a") == "s3://bucket/a" and arrow_uri("/tmp/a") == "/tmp/a" and arrow_uri("file:/tmp/a") == "file:/tmp/a"
    with pytest.raises(ValueError, match="dbfs"):
        arrow_uri("dbfs:/a")


@pytest.mark.parametrize("crowd", [2, 50, 1 << 17])
def test_crowded_groups_are_split_without_losing_a_link(spark, crowd):
    # Made-up fingerprints: close ones around a few centres, which share most of their blocks.
    r = random.Random(1)
    centres = [r.getrandbits(64) for _ in range(6)] + [0]
    bits = {c ^ sum(1 << b for b in r.sample(range(64), r.randrange(9))) for c in centres for _ in range(60)}
    group = {b: b for b in bits}

    def top(b):
        while group[b] != b:
            b = group[b]
        return b

    for a in bits:
        for b in bits:
            if (a ^ b).bit_count() <= 4:
                group[top(a)] = top(b)
    signed = {b: b - (1 << 64) if b >> 63 else b for b in bits}
    links = simhash.close_links(spark.createDataFrame([(s,) for s in signed.values()], "bits long"), new_run_dir(spark, "t"), crowd=crowd).collect()
    back = {s: b for b, s in signed.items()}
    assert all(top(back[x["a"]]) == top(back[x["b"]]) for x in links)
    found = {b: b for b in bits}
    for _ in range(len(bits)):
        before = dict(found)
        for x in links:
            a, b = back[x["a"]], back[x["b"]]
            found[a] = found[b] = min(found[a], found[b])
        if found == before:
            break
    assert len(set(found.values())) == len({top(b) for b in bits})


def test_edited_copies_of_benchmark_items_are_found(spark):
    # Made-up items and texts; three words in ten of each copy are replaced.
    r = random.Random(6)
    prose = lambda n: [r.choice(WORDS) for _ in range(n)]
    items = [prose(r.randint(25, 60)) for _ in range(100)]
    rows = [(k, " ".join(prose(80) + [r.choice(WORDS) if r.random() < 0.3 else w for w in words] + prose(80))) for k, words in enumerate(items)]
    rows += [(1000 + k, " ".join(prose(200))) for k in range(300)]
    benchmark = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(items)], "item_id long, text string")
    got = [(x["doc_id"], x["item_id"]) for x in decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()]
    assert all(d == k for d, k in got) and len(got) >= 90


def test_a_rare_language_is_judged_by_distance_too(spark):
    # Made-up texts: 80 in one language, 5 in another, and one of symbols that claims the rare language.
    r = random.Random(5)
    prose = lambda words: " ".join(r.choice(words) for _ in range(r.randint(300, 390)))
    rows = [(k, prose(WORDS[:300]), "en") for k in range(80)] + [(100 + k, prose([w.upper() for w in WORDS[300:]]), "xx") for k in range(5)]
    rows.append((200, " ".join(f"{r.randrange(10**6)}=%{r.randrange(99)}" for _ in range(350)), None))
    folder = new_run_dir(spark, "t")
    rules.text_signals(spark.createDataFrame(rows, "doc_id long, text string, lang string")).write.parquet(f"{folder}/s")
    kept = {x["doc_id"] for x in rules.judge(spark.read.parquet(f"{folder}/s")).where("kept").collect()}
    assert 200 not in kept and {100 + k for k in range(5)} <= kept and len(kept) >= 81
