"""Shared lines, periodic runs and shared openings against plain computations on small rows. All texts are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from gridcast.llm import lines, periodic, trie
from gridcast.llm.grammar import Grammar

BLANKS = " \t\n\x0b\f\r"


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by trying each period at each place."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> str:
    words = []
    for _ in range(rng.randint(0, 6)):
        phrase = [rng.choice("abé"[: rng.randint(1, 3)]) for _ in range(rng.randint(1, 9))]
        words += (phrase * rng.randint(1, 9))[: rng.randint(1, 60)]
    return rng.choice([" ", "\n", " \t"]).join(words)


def test_grammar_comparisons_match_plain_ones():
    rng = random.Random(1)
    for _ in range(60):
        row = np.array([rng.choice([7, 8, 9][: rng.randint(1, 3)]) for _ in range(rng.randint(2, 80))] * rng.randint(1, 4) + [0], np.uint64)
        pairs = [(i, j) for i in range(len(row)) for j in range(len(row)) if i != j]
        got = Grammar(row).common(np.array([i for i, _ in pairs]), np.array([j for _, j in pairs]))
        for (i, j), n in zip(pairs, got.tolist(), strict=True):
            rest = min(len(row) - i, len(row) - j)
            differs = np.flatnonzero(row[i : i + rest] != row[j : j + rest])
            assert n == differs[0]


def test_runs_match_trying_every_period(spark):
    rng = random.Random(2)
    texts = [*(repetitive(rng) for _ in range(400)), None, "", " \n ", "x" * 5000, "a " * 3000, "no no no no no", "no no no no no no"]
    made = [(i, t, "other") for i, t in enumerate(texts)] + [(None, "go " * 9, None), (3, texts[3], "other")]
    got = periodic.periodic_runs(spark.createDataFrame(made, "doc_id long, text string, runs string")).collect()
    assert len(got) == len(made)
    by_id = dict((i, t) for i, t, _ in made)
    for r in got:
        words = (by_id[r.doc_id] or "").split()
        want = plain_runs(words)
        assert [tuple(x) for x in r.runs] == want
        gone = {k for s, n, q in want for k in range(s + q, s + n)}
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    digests = {r.doc_id: r for r in periodic.run_digests(spark.createDataFrame([(1, "b " + "a " * 7), (2, None)], "doc_id long, text string")).collect()}
    assert digests[1][1:6] == (1, 1, 7, 1, 7000) and digests[2][1:6] == (0, None, None, None, None)
    assert periodic.run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("parts", [2, 64])
def test_shared_lines_stay_in_the_last_document_only(spark, parts):
    rng = random.Random(3)
    common = ["All of this line is repeated in most of the documents here", "Ébène " * 9, "short", "x" * 40, "y" * 39]
    made = []
    for i in range(150):
        picked = [rng.choice(common) for _ in range(rng.randint(0, 6))]
        text = "\n".join(rng.choice(["", "  ", "\t"]) + (x.upper() if rng.random() < 0.3 and x.isascii() else x) + rng.choice(["", " \r"]) for x in picked)
        made.append((i, text + rng.choice(["", "\n"]), "k"))
    made += [(900, None, "k"), (901, "", None), (902, "\n\n", "k"), (3, made[3][1], "again"), (None, common[0], "k"), (None, "\n" + common[0], "k")]
    where = defaultdict(set)

    def key(line: str) -> str:
        return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))

    for i, text, _ in made:
        for line in (text or "").split("\n"):
            where[key(line)].add(-1 if i is None else i)
    want = []
    for i, text, _ in made:
        split = (text or "").split("\n")
        kept = [x for x in split if len(key(x)) < 40 or len(where[key(x)]) < 5 or max(where[key(x)]) == (-1 if i is None else i)]
        want.append((i, len(split), len(split) - len(kept), "\n".join(kept)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        # Many ranges cut the common lines, few don't.
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        table = spark.createDataFrame(made, "doc_id long, text string, text_key string").repartition(7)
        got = [tuple(r) for r in lines.without_shared_lines(table).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert lines.without_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shared_openings_match_a_walked_tree(spark, monkeypatch):
    rng = random.Random(4)
    rows = []
    for c in range(60):
        rows += [(c, t, ("user", "assistant")[t % 2], rng.choice(["a", "bb"]), "k") for t in range(rng.randint(1, 9))]
    rows += [(70, None, None, None, "k"), (70, 1, "user", "x"), (71, 0, "", ""), (71, 0, "", ""), (None, 0, "user", "lost")]
    rows = [(*r, "k")[:5] for r in rows]
    listed = spark.createDataFrame([(80,), (81,), (3,), (None,)], "conv_id long")
    talks = defaultdict(list, {80: [], 81: []})
    for c, t, role, text, _ in rows:
        if c is not None:
            talks[c].append((-1 if t is None else t, role or "", text or ""))
    talks = {c: [x[1:] for x in sorted(v)] for c, v in talks.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, said in talks.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
            if d:
                children[tuple(said[: d - 1])].add(tuple(said[:d]))

    def below(node: tuple) -> tuple[int, int]:
        parts = [below(x) for x in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(x for x, _ in parts) or 1, own + sum(y for _, y in parts)

    want = {
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *below(n), tuple(sorted(c for c in m if len(talks[c]) == len(n))))
        for n, m in members.items()
    }
    # Short blocks and ranges, so that sums and lists run over several of them.
    monkeypatch.setattr(trie, "BLOCK", 3)
    monkeypatch.setattr(trie, "ID_RANGE", 7)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    nodes, ends = trie.prefix_nodes(table, listed)
    lists = defaultdict(list)
    for r in ends.orderBy("part").collect():
        lists[r.depth, r.key_a, r.key_b] += r.conv_ids
    got = [(*r[3:], tuple(lists[r.depth, r.key_a, r.key_b])) for r in nodes.select(*trie.NODE, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars").collect()]
    assert len(got) == len(want) and set(got) == want
    digests = {tuple(r)[:3]: r.ends_sha256 for r in trie.end_digests(ends).collect()}
    assert digests == {n: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for n, ids in lists.items() if ids}
    assert trie.node_digests(table.limit(0)).count() == 0
