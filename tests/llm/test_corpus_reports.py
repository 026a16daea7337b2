"""Source mixing, the filter audit and clustering against plain re-computations on small tables made here."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from mallpulse.llm import centroids, filteraudit, mixing

DOCS = "doc_id long, text string, source string, size int, mask int, place int"  # the last three clash with names used inside


@pytest.fixture(scope="module")
def docs():
    """Made-up documents with nulls, repeated rows and ids, copies, and one source of a single long text."""
    draw = random.Random(3)
    texts = [None, "", " \t\n", "BIG | Letters", "same " * 300, *(" ".join(draw.choices(["a", "Bc", "déf", "gh", "#", "x1", "y2", "z"], [5, 1, 5, 5, .01, 5, 5, 5],
                                                                                      k=draw.choice([5, 40, 250]))) for _ in range(80))]
    rows = [(i, t, draw.choice(["a", "b", "é", "", None]), 1, 1, 1) for i, t in enumerate(texts)]
    rows += [(1000 + i, draw.choice(texts), "b", 1, 1, 1) for i in range(60)] + [rows[7], rows[7], (None, texts[9], "a", 1, 1, 1), (None, None, None, 1, 1, 1)]
    return rows + [(5000, "long " * 3000, "one", 1, 1, 1)]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_mix_meets_the_targets(spark, docs, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 40)  # so that sources are drawn in several groups and rounds
    table = spark.createDataFrame(docs, DOCS)
    got = mixing.mix_sources(table.repartition(5)).collect()
    assert Counter(got) == Counter(mixing.mix_sources(table.coalesce(1)).collect())
    assert Counter((r["doc_id"], r["source"], r["size"]) for r in got) == Counter((r[0], r[2], len(words(r[1]))) for r in docs)
    sizes = Counter()
    for r in docs:
        sizes[r[2]] += len(words(r[1]))
    weight = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    targets, left = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while left > 1e-6:  # share, cut what is too much, share again
        free = [s for s in sizes if targets[s] < 3 * sizes[s] - 1e-6]
        share = left / sum(weight[s] for s in free)
        for s in free:
            targets[s] = min(targets[s] + share * weight[s], 3.0 * sizes[s])
        left = sum(sizes.values()) - sum(targets.values())
    taken = Counter()
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and 0 <= r["copies"] <= 3
        assert r["target"] == pytest.approx(targets[r["source"]])
        taken[r["source"]] += r["size"] * r["copies"]
    for s in set(sizes) - {"one"}:
        assert taken[s] == pytest.approx(targets[s], rel=.02, abs=20)  # so small groups can't meet every number
    assert abs(taken["one"] - targets["one"]) <= 1500  # whole copies only
    assert mixing.mix_sources(table.limit(0)).count() == 0
    assert [r["copies"] for r in mixing.mix_sources(table.where("text is null")).collect()].count(0) == sum(r[1] is None for r in docs)


def test_drawing_keeps_both_sums_and_the_chances():
    random_, sizes = np.random.default_rng(1), np.array([900, 400, 90, 80, 70, 60, 50, 50, 40, 30, 20, 10, 10, 5, 0, 0], float)
    chances, hits = np.linspace(.2, .8, len(sizes)), np.zeros(len(sizes))
    for _ in range(3000):
        drawn = mixing.draw_balanced(sizes, chances, random_)
        assert np.isin(drawn, (0, 1)).sum() >= len(sizes) - 2
        assert drawn.sum() == pytest.approx(chances.sum()) and sizes @ drawn == pytest.approx(sizes @ chances)
        hits += drawn
    assert np.abs(hits / 3000 - chances).max() < .05


def test_filter_audit_equals_applying_each_order(spark, docs):
    labels = [(i, i % 2, i % 3 == 0) for i in range(60)] + [(8, 1, 0), (8, None, None), (None, 1, 1)]
    labels = [(i, q, None if t is None else int(t)) for i, q, t in labels]
    first, known = {}, {}
    for r in docs:
        if r[0] is not None:
            first[r[1] or ""] = min(first.get(r[1] or "", math.inf), r[0])
    for i, q, t in labels:
        known.setdefault(i, [0, 0])
        known[i] = [known[i][0] or q == 1, known[i][1] or t == 1]
    failing = []
    for doc_id, text, source, *_ in docs:
        text, w = text or "", words(text)
        fails = [len(w) < 200, 100 * len(set(w)) < 50 * len(w), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search(r"[#$%&*|]", text)),
                 first.get(text, math.inf) < (math.inf if doc_id is None else doc_id)]
        failing.append((source or "", {f for f, failed in zip("ABCDE", fails) if failed}, known.get(doc_id, [0, 0]) if doc_id is not None else [0, 0]))
    expected, shares = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {p for p, _, _ in failing}:
            here = [(f, label) for p, f, label in failing if p == part]
            for step, own in enumerate(order, 1):
                now = [(f, label) for f, label in here if own in f and not f & set(order[:step - 1])]
                expected[part, order, step] = (sum(not f & set(order[:step]) for f, _ in here), len(now), sum(own in f for f, _ in here) - len(now),
                                               sum(f == {own} for f, _ in here), sum(label[0] for _, label in now), sum(label[1] for _, label in now))
                shares[part, own] += len(now)
    table, labels = spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): tuple(r[3:]) for r in filteraudit.audit_filters(table, labels).collect()}
    assert got == {key: (*counts, shares[key[0], key[1][key[2] - 1]]) for key, counts in expected.items()}
    assert filteraudit.audit_filters(table.limit(0), labels).count() == 0


def test_only_possible_repeats_are_grouped(spark, monkeypatch):
    """With many blocks too, no repeated text is cleared, and nearly all others are."""
    monkeypatch.setattr(filteraudit, "BLOCK_TEXTS", 1000)
    rows = spark.range(20_000).selectExpr("if(id < 200, 'copy', if(id < 400, concat('pair', id % 100), concat('text', id))) as text").selectExpr("text", "xxhash64(text) as place")
    found = Counter(r["text"] for r in filteraudit.possible_repeats(rows, rows.select("place")).collect())
    assert found["copy"] == 200 and sum(found[f"pair{i}"] for i in range(100)) == 200
    assert sum(found.values()) < 400 + 20


def test_clusters_equal_plain_k_means(spark):
    draw = random.Random(7)
    rows = [(i, [draw.choice([-1.5, 0.0, .25, 2.0]) + i % 5 for _ in range(4)]) for i in range(150)]
    rows += [rows[3], rows[3], (None, [1.0, 2.0, 3.0, 4.0]), (200, [3e9, 0.0, 0.0, 1.0])]
    unusable = [(201, None), (202, []), (203, [1.0] * 5), (204, [1.0, None, 1.0, 1.0]), (205, [math.nan] * 4), (206, [math.inf] * 4), (207, [1e300] * 4)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + unusable], "vec_id long, embedding array<double>, cluster int")
    whole = sorted(([math.floor(1024 * x) for x in v] for _, v in rows))
    points = sorted((hashlib.sha256(f"3:{'' if i is None else i}".encode()).hexdigest(), [math.floor(1024 * x) for x in v]) for i, v in rows)
    points = [v for _, v in points[:8]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(points))
    for _ in range(10):
        members = [[] for _ in points]
        for v in whole:
            members[nearest(v)[1]].append(v)
        points = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, points)]
    found = [(i, *nearest([math.floor(1024 * x) for x in v])) for i, v in rows]
    inertia = Counter()
    for _, distance, number in found:
        inertia[number] += distance

    def fits(n):
        return n if n < 2 ** 63 else None
    expected = Counter((i, number, fits(distance), fits(inertia[number]), fits(sum(inertia.values())), hashlib.sha256(",".join(map(str, points[number])).encode()).hexdigest())
                       for i, distance, number in found)
    assert Counter(map(tuple, centroids.cluster(table, size=4).collect())) == expected
    assert centroids.cluster(table.limit(0), size=4).count() == 0
    assert {r["cluster"] for r in centroids.cluster(table.where("vec_id < 3"), size=4).collect()} == {0, 1, 2}
