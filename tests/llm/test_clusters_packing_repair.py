"""Clustering, packing and chat repair against brute force over small rows made up for these tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinerank.llm import hadamard, packing, turn_repair


def lloyd(keys, vectors, clusters, rounds, seed):
    """Plain k-means over integers with floors for means."""
    first = sorted(range(len(keys)), key=lambda i: hashlib.sha256(f"{seed}:{keys[i]}".encode()).hexdigest())[:clusters]
    centres = [list(vectors[i]) for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        found = [nearest(v)[1] for v in vectors]
        for i in set(found):
            mine = [v for v, f in zip(vectors, found) if f == i]
            centres[i] = [sum(column) // len(mine) for column in zip(*mine)]
    return [nearest(v) for v in vectors], centres


def test_clusters_equal_plain_search(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-1.0, 0.25, 0.5, 3.0]) * (i % 7) for _ in range(64)], "x") for i in range(150)]
    rows += [(900, rows[3][1], "copy"), (901, [0.0] * 64, None), (902, [5000.0] + [0.0] * 63, "far")]
    odd = [(903, None, ""), (904, [1.0] * 63, ""), (905, [float("nan")] + [0.0] * 63, ""),
           (906, [None] + [0.0] * 63, ""), (907, [float("inf")] + [0.0] * 63, "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, CLUSTER string")
    found, centres = hadamard.cluster_vectors(table, clusters=12, rounds=3)
    expected, plain = lloyd([r[0] for r in rows], [[int(np.floor(256 * x)) for x in r[1]] for r in rows], 12, 3, hadamard.SEED)
    assert centres == plain
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in found.collect()} == dict(zip([r[0] for r in rows], expected))


def test_clusters_of_few_huge_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1e30] * 64), (2, [-1e30] * 64)], "vec_id long, embedding array<double>")
    found, centres = hadamard.cluster_vectors(table, clusters=1, rounds=1)
    assert len(centres) == 1 and {r["distance"] for r in found.collect()} == {hadamard.GREATEST}
    assert [r["distance"] for r in hadamard.cluster_vectors(table.limit(1))[0].collect()] == [0]
    none, centres = hadamard.cluster_vectors(table.limit(0))
    assert none.count() == 0 and centres == []


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


ODD_TEXTS = [None, "", " ", "Then, we'll go.", "x<|endoftext|>y z", "ÉCOLE,\tß a\x1cb", "İstanbul. ét 12th", "日本 語。", "a.. b,, ."]


def test_word_ids_equal_whole_texts(tokenizer_path):
    plain = Tokenizer.from_file(tokenizer_path)
    texts = [t or "" for t in ODD_TEXTS] + ["the The, THE. cat's " * 40]
    encoder = packing.WordEncoder(tokenizer_path, most_words=5)
    for some in (texts[:3], texts[3:], texts):
        expected = [plain.encode(t, add_special_tokens=False).ids for t in some]
        assert [np.frombuffer(b, "<u4").tolist() for b in encoder.batch(some)] == expected


def test_best_fit_leaves_one_bin_half_full_at_most():
    rng = random.Random(2)
    for _ in range(50):
        sizes = [rng.randint(1, 100) for _ in range(rng.randint(0, 80))]
        bins, offsets, fills = packing.best_fit(sizes, 100)
        for number, fill in enumerate(fills):
            parts = sorted((o, s) for b, o, s in zip(bins, offsets, sizes) if b == number)
            assert [o for o, _ in parts] == [sum(s for _, s in parts[:i]) for i in range(len(parts))]
            assert fill == sum(s for _, s in parts) <= 100
        assert sum(fill <= 50 for fill in fills) <= 1


def test_packing_round_trip(spark, tokenizer_path):
    """Every text comes back from the sequences, which are few though each partition packs by itself."""
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(["one", "two.", "Three,", "xyzzy"], k=rng.choice([1, 5, 20, 90]))), None) for i in range(400)]
    rows += [(1000 + i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "same", ""), (900, "same", ""), (900, "same", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, LENGTH string").repartition(20)
    packed = packing.pack_documents(docs, tokenizer_path, length=64, keep_ids=True)
    pieces = packed.toPandas()
    whole = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packing.sequences(packed).collect()}
    plain = Tokenizer.from_file(tokenizer_path)
    expected = sorted(plain.encode(t or "", add_special_tokens=False).ids + [0] for _, t, _ in rows)
    assert all(zlib.crc32(ids) == crc for ids, crc in zip(pieces["ids"], pieces["ids_crc32"]))
    assert pieces.groupby("sequence_id")["length"].sum().to_dict() == {k: len(v) for k, v in whole.items()}
    back, texts = {}, []
    for p in pieces.sort_values("start").itertuples():
        back.setdefault((p.doc_id if p.doc_id == p.doc_id else None), []).append(
            (p.start, whole[p.sequence_id][p.offset:p.offset + p.length].tolist()))
    for parts in back.values():
        for start, ids in parts:
            texts.append(ids) if start == 0 else texts.__setitem__(-1, texts[-1] + ids)
    assert sorted(texts) == expected
    assert len(whole) <= 1.02 * len(packing.best_fit(pieces["length"], 64)[2]) + 1
    assert packing.pack_documents(docs.limit(0), tokenizer_path).count() == 0


def cheapest(rows):
    """The cheapest edits of one chat with the least letters, and its repaired lines, from all strings of edits."""
    costs, after = {"K": 0, "R": 2, "D": 3, "I": 2}, {"": "u", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    seen, best = set(), {"": (0, "", ())}

    def put(ways, state, cost, letters, lines):
        if state not in ways or (cost, letters) < ways[state][:2]:
            ways[state] = cost, letters, lines

    def inserted(ways):
        for _ in range(3):
            for state, (cost, letters, lines) in list(ways.items()):
                put(ways, after[state], cost + 2, letters + "I", lines + (names[after[state]] + ":",))
        return ways

    for _, role, text in rows:
        bare, ways = re.sub("[\x20\x09-\x0D]", "", text), {}
        lost, late = not bare or (role, text) in seen, bare[-1:] not in (".", "!", "?")
        seen.add((role, text))
        for state, (cost, letters, lines) in inserted(best).items():
            put(ways, state, cost + costs["D"], letters + "D", lines)
            wanted = after[state]
            if not lost:
                put(ways, wanted, cost + costs["R"] + late, letters + "R", lines + (f"{names[wanted]}:{text}",))
                if role[:1] == wanted or (role[:1], state) == ("s", ""):
                    put(ways, role[:1], cost + late, letters + "K", lines + (f"{role}:{text}",))
        best = ways
    return min(way for state, way in inserted(best).items() if state in ("", "a"))


def test_repaired_chats_equal_all_edits(spark):
    rng, chats = random.Random(4), {}
    for i in range(120):
        chats[i or None] = [(rng.choice([None, *range(6)]), rng.choice(["system", "user", "assistant", "user", "tool", None]),
                             rng.choice(["Yes.", "No", "Why?", "", " \n", None, "Long " * 50 + "!"])) for _ in range(rng.randint(1, 9))]
    rows = [(c, *turn, "x") for c, turns in chats.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, AT string").repartition(16)
    found = {r["chat"]: r for r in turn_repair.repair_report(turn_repair.repair_chats(turns)).collect()}
    assert found.keys() == chats.keys()
    for chat, said in chats.items():
        ordered = sorted(((t, r or " ", " " if x is None else x) for t, r, x in said), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        cost, letters, lines = cheapest(ordered)
        got = found[chat]
        assert (got["cost"], got["audit"]) == (cost, letters)
        assert got["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        numbers = {t for t, _, _ in ordered if t is not None}
        assert got["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
    assert turn_repair.repair_report(turn_repair.repair_chats(turns.limit(0))).count() == 0


def test_segments_of_a_chat_are_repaired_as_one():
    rng, only = random.Random(8), turn_repair.NEVER
    for _ in range(500):
        turns = [(rng.choice("suax"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(2, 16))]
        cuts = sorted(rng.sample(range(1, len(turns)), min(len(turns) - 1, 3)))
        parts = [turns[a:b] for a, b in zip([0, *cuts], [*cuts, len(turns)])]
        states = turn_repair.states_at_cuts([turn_repair.summary(p) for p in parts])
        apart = [letters for part, (first, last) in zip(parts, states) for letters, _, _ in
                 turn_repair.cheapest_edits(part, first, tuple(0 if s == last else only for s in turn_repair.STATES))]
        assert apart == [letters for letters, _, _ in turn_repair.cheapest_edits(turns)]
