"""Packing, periodic runs and middle filling against plain versions, on small and odd tables."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from saferow.llm import middle_filling, packing, repetition

SCHEMA = "doc_id bigint, text string, sequence_id string, _rank int, runs int"  # the last three clash with names in use


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up documents: nulls, blanks, marks, loops of words, a long text, a repeated row and a null id."""
    rng = random.Random(3)
    texts = [None, "", " \t\n", "a", "a  b\n\n c ", "<|endoftext|> x<|endoftext|>", "don't it's 12a\u0085b ４５ 漢字 é", "x <P> y", " lead"]
    for k in range(60):
        w = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.choice([3, 20, 90]))]
        texts.append(rng.choice([" ", "\n", "  "]).join(w * rng.choice([1, 1, 3]) + w[: rng.randrange(3)]))
    texts.append(" ".join(rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(6000)))
    rows = [(k, text, "s", 1, None) for k, text in enumerate(texts)]
    return [*rows, rows[20], (None, "no id here", None, None, None)]


@pytest.fixture(scope="module")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


def test_ids_equal_those_of_the_tokenizer_file(odd, odd_rows, empty, ranks):
    whole = Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    found = defaultdict(dict)
    for r in packing.tokenised(odd.dropDuplicates(["doc_id"]), ranks, size=100).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 100
        found[r.doc_id][r.start] = ids
    for k, text, *_ in odd_rows:
        parts = [found[k][s] for s in sorted(found[k])]
        assert sorted(found[k]) == list(range(0, 100 * len(parts), 100))
        assert sum(parts, []) == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
    assert packing.tokenised(empty, ranks).count() == 0


def test_each_piece_has_a_place_of_its_own(spark, odd, empty, ranks):
    parts = packing.tokenised(odd, ranks, size=64).withColumn("_rank", F.lit("kept"))
    packed = packing.pack(parts, 64)
    rows = packed.collect()
    assert packed.columns == [*parts.columns, "sequence_id", "offset"] and {r["_rank"] for r in rows} == {"kept"}
    key = lambda r: (r.doc_id, r.start, r.length, r.ids)
    assert Counter(map(key, rows)) == Counter(map(key, parts.collect()))
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append(r)
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert len(by_sequence) <= 1.02 * sum(r.length for r in rows) / 64 + 1
    whole = {r.sequence_id: r for r in packing.sequences(packed, 64).collect()}
    for k, members in by_sequence.items():
        ids = b"".join(bytes(r.ids) for r in sorted(members, key=lambda r: r.offset))
        tokens = len(ids) // 4
        assert whole[k].tokens == tokens
        assert bytes(whole[k].ids) == (ids if tokens & (tokens - 1) == 0 else ids.ljust(256, b"\0"))
    assert packing.pack(packing.tokenised(empty, ranks)).count() == 0
    unfit = spark.createDataFrame([(1, 0, None), (2, 0, 0), (3, 0, 65), (4, 0, 64)], "doc_id int, start int, length int")
    assert {r.doc_id: r.sequence_id for r in packing.pack(unfit, 64).collect()} == {1: None, 2: None, 3: None, 4: 0}


def test_patterns_follow_the_rule_piece_by_piece():
    """Taking pieces singly from the longest down, each into the emptiest pack with room, fills packs alike."""
    rng = random.Random(5)
    for _ in range(200):
        size = rng.choice([7, 32, 100])
        counts = Counter(rng.choice([rng.randint(1, size), 1, size // 3 + 1]) for _ in range(rng.randrange(80)))
        room = []
        for length in sorted(counts.elements(), reverse=True):
            if room and max(room) >= length:
                room[room.index(max(room))] -= length
            else:
                room.append(size - length)
        made = packing.patterns(counts, size)
        got = [size - sum(a * b for a, b in content) for often, content in made for _ in range(often)]
        held = Counter()
        for often, content in made:
            for length, each in content:
                held[length] += often * each
        assert held == counts and sorted(got) == sorted(room)


def plain_runs(w, shortest):
    """All runs by trying every period at every place."""
    best = {}
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j + q - i >= max(shortest, 2 * q):
                best.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((i, n, q) for (i, n), q in best.items())


def test_runs_match_every_period(odd, odd_rows, empty):
    got = {r.doc_id: r for r in repetition.periodic_runs(odd).collect()}
    assert repetition.periodic_runs(odd).count() == len(odd_rows)
    for k, text, *_ in odd_rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(w, 12) if len(w) < 2000 else [tuple(r) for r in got[k].runs]
        assert [tuple(r) for r in got[k].runs] == runs
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert got[k].collapsed == " ".join(x for i, x in enumerate(w) if i not in gone)
    assert sum(bool(r.runs) for r in got.values()) > 10
    assert repetition.periodic_runs(empty).count() == 0


def test_runs_in_texts_full_of_small_periods():
    rng = random.Random(1)
    a, b = "a", "ab"
    while len(b) < 150:
        a, b = b, b + a
    texts = [b, "", "a" * 40, ("a" * 15 + "b") * 5 + "a" * 9, "ab" * 9 + "ba" * 7]
    for _ in range(300):
        unit = "".join(rng.choice("ab") for _ in range(rng.randint(1, 12)))
        text = list(unit * (80 // len(unit)) + "".join(rng.choice("ab") for _ in range(rng.randrange(30))))
        for _ in range(rng.randrange(3)):
            text[rng.randrange(len(text))] = "c"
        texts.append("".join(text))
    first = np.concatenate(([0], np.cumsum([len(x) for x in texts])))
    found = repetition.find_runs(np.frombuffer("".join(texts).encode(), np.uint8).astype(np.uint64), first, 12)
    assert [tuple(r) for r in found.tolist()] == [(k, *r) for k, x in enumerate(texts) for r in plain_runs(x, 12)]


def test_middles_move_and_come_back(odd, odd_rows, empty):
    moved = middle_filling.rearrange(odd, percent=90, suffix_first=50)
    back = middle_filling.restored(F.col("output"), F.col("form"))
    rows = moved.withColumn("back", back).collect()
    assert len(rows) == len(odd_rows) and middle_filling.rearrange(empty).count() == 0
    texts = {k: text or "" for k, text, *_ in odd_rows}
    for r in rows:
        text = texts[r.doc_id]
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        digest = hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
        form = "spm" if h[3] % 100 < 50 else "psm"
        if not text or "<P>" in text or h[2] % 100 >= 90:
            form = "plain"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        lengths = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert (r.units, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) == (len(units), form, *lengths, output, text)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
