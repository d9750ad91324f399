"""The operators' cores against plain definitions, on small random and odd inputs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from fxloom.llm import chat, decontaminate, huffman, packing, quality, rules, simhash, substrings, suffixes
from fxloom.llm.tokens import WordIds, tokenizer_path


@pytest.mark.parametrize("seed", range(200))
def test_suffix_array_equals_sorting(seed):
    r = random.Random(seed)
    text = [r.randrange(r.choice([1, 2, 3, 9])) for _ in range(r.randrange(60))]
    assert suffixes.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_runs_equal_counting():
    r = random.Random(5)
    for _ in range(100):
        times = {bytes(r.choice(b"ab") for _ in range(r.randrange(25))): r.choice([1, 1, 2]) for _ in range(4)}
        n = Counter()
        for t, many in times.items():
            for i in range(len(t) - 3):
                n[t[i : i + 4]] += many
        runs = suffixes.repeated_runs(list(times), list(times.values()), 4)
        got = [[a + i for a, many in some for i in range(many)] for some in runs]
        assert got == [[i for i in range(len(t) - 3) if n[t[i : i + 4]] > 1] for t in times]


@pytest.mark.parametrize("block", [1, 2000, 1 << 17])
def test_contexts_cover_every_string_once(block, monkeypatch):
    monkeypatch.setattr(substrings, "SEGMENT", 700)
    monkeypatch.setattr(substrings, "BLOCK", block)
    texts = [random.Random(size).randbytes(size) for size in (0, 400, 399, 401, 3000, 400, 699, 1100, 1)]
    found = [row for runs in substrings.contexts(texts, 400) for row in zip(*(c.tolist() for c in runs), strict=True)]
    assert [(k, at + i) for k, at, n, *_ in found for i in range(n)] == [(k, i) for k, t in enumerate(texts) for i in range(len(t) - 399)]
    # The anchor lies in every string of its run.
    assert all(n - 1 <= off <= 400 - substrings.GRAM for _, _, n, _, off, _ in found)


def test_contexts_do_not_depend_on_other_texts():
    texts = [random.Random(size).randbytes(size) for size in (900, 1500, 400)]
    together = [row[1:] for runs in substrings.contexts(texts, 400) for row in zip(*(c.tolist() for c in runs), strict=True)]
    alone = [row[1:] for t in texts for runs in substrings.contexts([t], 400) for row in zip(*(c.tolist() for c in runs), strict=True)]
    assert together == alone


@pytest.mark.parametrize("n,vocabulary", [(0, 3), (1, 3), (5, 1), (511, 7), (512, 7), (513, 400), (60_000, 49_408), (400_000, 90_000)])
def test_huffman_round_trip(n, vocabulary):
    ids = np.minimum((np.random.default_rng(n).pareto(1, n) * 50).astype(np.int64), vocabulary - 1)
    ids[: n // 2] = np.arange(n // 2) % vocabulary
    lengths = huffman.code_lengths(np.bincount(ids, minlength=vocabulary))
    words, starts = huffman.encode(ids, lengths, huffman.canonical_codes(lengths))
    assert lengths.max(initial=0) <= (huffman.MAX_BITS if vocabulary < 65_536 else 18)
    assert (huffman.decode(words, starts, n, huffman.decoding_table(lengths)) == ids).all()


@pytest.mark.parametrize("seed", range(20))
def test_plan_places_every_piece_once_without_gaps(seed):
    r = random.Random(seed)
    counts = Counter()
    for _ in range(r.choice([0, 1, 3, 50, 800])):
        counts[r.choice([1, 4096, r.randint(1, 4096), r.randint(1, 400), r.randint(1300, 2100)])] += r.choice([1, 1, 50])
    ranks, sequences = Counter(), {}
    for length, rank, n, first, each, offset in packing.plan_packing(counts).rows:
        assert rank == ranks[length]
        ranks[length] += n
        for k in range(n):
            sequences.setdefault(first + k // each, []).append((offset + k % each * length, length))
    assert ranks == counts
    for places in sequences.values():
        ends = [0, *(a + b for a, b in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 4096
    total = sum(k * n for k, n in counts.items())
    assert len(sequences) <= 1.3 * total / 4096 + 1


def test_word_ids_equal_the_whole_tokenizer():
    from tokenizers import Tokenizer

    path = tokenizer_path()
    whole, ours = Tokenizer.from_file(path), WordIds(path)
    for text in (None, "", "  ", "It's Él, und GROẞ!? 12.5\t\n", "a<|endoftext|>b", "\x1c!\x1c! é İ ﬁ", "über-groß, naïve. x" * 50):
        want = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == want


def _plain_fingerprint(text):
    words = (text or "").encode().translate(bytes(c | 32 if 65 <= c <= 90 else c for c in range(256))).split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, " \n", "One", "one two THREE", "a b c d", "a b c d é", "x y " * 700])
def test_fingerprint_equals_its_definition(text):
    assert simhash.fingerprint(text) == _plain_fingerprint(text)


def test_close_fingerprints_share_a_group_and_are_linked():
    r = random.Random(3)
    masks = [m & (1 << 64) - 1 for m in simhash.block_masks(4, 7)]
    for _ in range(300):
        a = r.getrandbits(64)
        b = a
        for bit in r.sample(range(64), 4):
            b ^= 1 << bit
        assert any(a & m == b & m for m in masks)
        assert len(list(simhash.group_links(np.array([a, b], np.uint64).view(np.int64), 4))) == 1


def test_repeated_words_equal_counting():
    r = random.Random(1)
    for _ in range(200):
        ids = [r.randrange(4) for _ in range(r.randrange(15))]
        n = Counter(tuple(ids[i : i + 3]) for i in range(len(ids) - 2))
        covered = {i + k for i in range(len(ids) - 2) if n[tuple(ids[i : i + 3])] > 1 for k in range(3)}
        assert rules.repeated_words(np.array(ids, np.int64)) == len(covered)


def test_alignment_finds_edited_copies():
    item = np.arange(20)
    text = np.concatenate([np.full(7, 99), item[:8], [50], item[9:14], item[15:], np.full(5, 98)])
    score, first, last = decontaminate.align(item, text)
    assert (score, first, last) == (2 * 18 - 2, 7, 26)


def test_cheapest_roles_equal_trying_all_ways():
    # Made-up role sequences.
    from itertools import product

    r = random.Random(2)
    for _ in range(60):
        roles = [r.choice(["system", "user", "assistant", None]) for _ in range(r.randrange(1, 6))]
        cost = lambda path: sum(chat._table(x)[a, b] for x, a, b in zip(roles, path, path[1:], strict=False)) + chat.END[path[-1]]
        best = min(cost((0, *p)) for p in product((1, 2, 3), repeat=len(roles)))
        assert cost(chat.cheapest_roles(roles)) == best


def test_share_of_capitals_is_the_whole_texts():
    for text in ("aB" * 399, "a" * 900 + "B" * 100, "aB" * 1000):
        assert f" upper {10 * text.count('B') // len(text)}" in quality.features(text)
