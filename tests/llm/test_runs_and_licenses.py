"""Periodic runs, license notices and hard negatives against plain Python on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pitwall.llm import grid, hard_negatives, licenses, periodic_runs


def runs_by_search(words: list, least: int = 6, turns: int = 4) -> list[tuple[int, int, int]]:
    """Every maximal stretch with each period, of which the smallest period counts."""
    found: dict = {}
    for period in range(len(words) // turns, 0, -1):
        same = [i + period < len(words) and words[i] == words[i + period] for i in range(len(words) + 1)]
        start = 0
        for i, x in enumerate(same):
            if not x:
                if i > start and i - start + period >= max(least, turns * period):
                    found[start, i - start + period] = period
                start = i + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_search(spark):
    """Made-up texts over few words, some with planted periods, next to null, empty and very long ones."""
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n", "a", "a a a a a", "a a a a a a", "é\tb " * 4 + "é", "x y " * 20_000]
    for _ in range(150):
        words = rng.choices("abcde"[: rng.randint(1, 5)], k=rng.randrange(50))
        at = rng.randrange(len(words) + 1)
        words[at:at] = (rng.choices("abcdef", k=rng.randint(1, 7)) * 8)[: rng.randrange(50)]
        texts.append(" ".join(words))
    rows = [(None if i % 50 == 9 else i % 120, text, "clashes with a result column") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    want = []
    for i, text, _ in rows:
        words = (text or "").split()
        runs = [(0, 40_000, 2)] if len(words) == 40_000 else runs_by_search(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = " ".join(word for k, word in enumerate(words) if k not in gone)
        want.append((i, len(words), tuple(runs), kept))
    got = [(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs.collapse_runs(docs).collect()]
    assert Counter(got) == Counter(want)

    report = Counter(map(tuple, periodic_runs.run_report(docs).collect()))
    expected: Counter = Counter()
    for i, _, runs, kept in want:
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        milli = 1000 * best[1] // best[2] if runs else None
        expected[i, len(runs), *best, milli, *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, kept))] += 1
    assert report == expected
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def test_license_notices(spark):
    """Made-up texts around real notices: cut, with an added word, spread over lines, repeated, and words that only look alike."""
    permission = next(t.text for t in licenses.NOTICES if t.text.startswith("Permission is"))
    changed = permission.replace("copy", "single copy")
    texts = {
        1: (None, 0, None, None, "", ""),
        2: ("", 0, None, None, "", ""),
        3: ("The MIT\nlicense, the mit-License", 2, 1, 4, "mit", "mit"),
        4: ("mit license " * 3000, 3000, 0, 5998, "mit", "mit"),
        5: (f"// {changed} and more", 0, None, None, "", "mit"),
        6: (" ".join(permission.split()[:7]), 0, None, None, "", ""),
        7: ("submit license public license general apache", 0, None, None, "", ""),
        8: ("Apache License or GNU general   PUBLIC license", 2, 0, 4, "apache,gpl", "apache,gpl"),
        9: ("Licensed under CC BY-NC 4.0.", 0, None, None, "", "cc-by-nc"),
        None: ("É mit license É", 1, 1, 1, "mit", "mit"),
    }
    rows = [(i, x[0], "clashes", 0) for i, x in texts.items()]
    docs = spark.createDataFrame([*rows, rows[3], (3, "another text", "", 0)], "doc_id long, text string, label string, n_words int")
    got = Counter((r.doc_id, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licenses.scan_licenses(docs).collect())
    want = Counter((i, *x[1:]) for i, x in texts.items())
    want[4, *texts[4][1:]] += 1
    want[3, 0, None, None, "", ""] += 1
    assert got == want
    scores = {r.doc_id: r.score for r in licenses.scan_licenses(docs.where("doc_id in (5, 7, 8)")).collect()}
    assert scores[7] == 0 and scores[8] == 1 and licenses.LEAST_SHARE <= scores[5] < 1
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
    span = licenses.license_spans(docs.where("doc_id = 5")).first()
    assert (span.label, span.first_word) == ("mit", 0) and abs(span.n_words - len(changed.split())) <= 2


def negatives_by_search(rows: list, anchors: set[int]) -> set[tuple]:
    out = set()
    for a, label, x in {i: (i, label, x) for i, label, x in sorted(rows, reverse=True) if i in anchors}.values():
        best: dict = {}
        for i, other, y in rows:
            if i != a:
                score = sum(p * q for p, q in zip(x, y))
                best[i, other == label] = max(score, best.get((i, other == label), score))
        ranked = sorted((-score, i, same) for (i, same), score in best.items())
        for score, positive, _ in [r for r in ranked if r[2]][:5]:
            fits = [(i, s) for s, i, same in ranked if not same and 50 * -score <= 100 * -s <= 95 * -score]
            out |= {(a, positive, k + 1, i, -score, -s) for k, (i, s) in enumerate(fits[:3])}
    return out


def test_hard_negatives_equal_search(spark, monkeypatch):
    """Close clusters, a hot label, ties, copies, short vectors and unusable rows, with tasks and blocks of a few rows."""
    rng = np.random.default_rng(8)
    centres = rng.integers(-40, 40, (6, 20))
    x = centres[rng.integers(0, 6, 400)] + rng.integers(-6, 6, (400, 20))
    x[30:60] = x[30]
    labels = np.where(rng.random(400) < 0.4, 1, rng.integers(0, 5, 400))
    rows = [(i, int(labels[i]), x[i].tolist()) for i in range(400)]
    rows += [rows[20], rows[31], (500, 9, x[5].tolist()), (510, 2, [0] * 20), (520, 2, x[3][:4].tolist() + [0] * 16)]
    sent = [*rows[:-1], (520, 2, x[3][:4].tolist()), (None, 1, [1]), (530, None, [1]), (540, 1, None)]
    table = spark.createDataFrame([(*r, 0) for r in sent], "id long, label long, vector array<long>, score int")
    want = negatives_by_search(rows, {i for i, _, _ in rows if i % 10 == 0})
    assert len(want) > 200
    assert set(map(tuple, hard_negatives.hard_negatives(table, "id % 10 = 0").collect())) == want
    for module, name, value in ((hard_negatives, "HELD", 200), (hard_negatives, "ANCHORS", 7), (hard_negatives, "STEP", 3), (grid, "LEAST_ROWS", 16), (grid, "ROWS", 13)):
        monkeypatch.setattr(module, name, value)
    assert set(map(tuple, hard_negatives.hard_negatives(table, "id % 10 = 0").collect())) == want
    assert hard_negatives.hard_negatives(table.limit(0), "id % 10 = 0").count() == 0
    odd = spark.createDataFrame([(50, None, 1), (100, [1.0, None], 1), (150, [float("nan")], 1), (200, [float("inf")], 1), (250, [], 1)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mined_embeddings(odd).count() == 0
    assert hard_negatives.mined_embeddings(odd.withColumn("id", F.lit(1)).limit(0)).count() == 0
