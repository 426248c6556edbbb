"""The text operators against plain Python on small rows, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import archives, contamination, grid, language, mixing, near_duplicates, repeated_passages, text_quality, toxicity
from pitwall.llm import url_filter, vector_search
from pitwall.llm.components import components

DOCUMENTS = "doc_id long, text string, source string, n_words string"


def made_up_texts() -> list[str | None]:
    """Invented texts: null, empty, short, copies, near copies, shared passages and one very long text."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)] + ["Été", "ß1", "A-b"]
    base = [" ".join(rng.choices(words, k=60)) for _ in range(12)]
    near = [" ".join(w if rng.random() > 0.02 else "new" for w in base[0].split()) for _ in range(12)]
    shared = " ".join(rng.choices(words, k=30))
    mixed = [" ".join(rng.choices(words, k=n)) + "\t" + shared + "\n" + " ".join(rng.choices(words, k=9)) for n in range(12)]
    return [None, "", "  \n", "one", "One", "one two three", *base, *base[:3], base[1].upper(), *near, *mixed, " ".join(rng.choices(words, k=30_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 % 101, text, [None, "a", "b", "c"][i % 4], "clashes with a result column") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5).cache()


def texts(df) -> dict[int, bytes]:
    return {r.doc_id: (r.text or "").encode() for r in df.collect()}


def lower(text: bytes) -> bytes:
    return text.translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256)))


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for i, text in texts(docs).items():
        words = lower(text).split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_repeated_passages_equal_window_search(docs):
    words = {i: text.split() for i, text in texts(docs).items()}
    first: dict = {}
    for i in sorted(words):
        for j in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][j : j + 13]), i)
    want = {}
    for i, own in words.items():
        gone = {k for j in range(len(own) - 12) if first[tuple(own[j : j + 13])] < i for k in range(j, j + 13)}
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone)
        want[i] = (len(own), len(gone), hashlib.sha256(kept).hexdigest())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_passages.remove_repeats(docs, digest=True).collect()} == want
    assert any(n for _, n, _ in want.values())
    carried = repeated_passages.remove_repeats(docs, carry=("source", "n_words")).where("n_removed = 0")
    original = {(r.doc_id, r.text, r.source) for r in docs.collect()}
    assert {(r.doc_id, r.kept, r.carried.source) for r in carried.collect()} <= original


def test_text_around_a_repeat_stays(spark):
    """Line breaks and indentation outside the repeated passage, character by character."""
    passage = " ".join(f"word{i}" for i in range(13))
    text = f"def f(x):\n    # {passage}\n\treturn é\n\n{passage.replace(' ', chr(10))} end\n"
    docs = spark.createDataFrame([(1, passage), (2, text), (3, f" {passage}\n"), (4, " a\n\n b ")], "doc_id long, text string")
    got = {r.doc_id: r.kept for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == {1: passage, 2: "def f(x):\n    # \n\treturn é\n\n end\n", 3: " \n", 4: " a\n\n b "}


def test_contamination_equals_window_search(spark, docs):
    found = texts(docs)
    passage = " ".join(max(found.values(), key=len).decode().split()[100:125])
    items = [(1, passage), (2, "ONE, two"), (3, None), (4, ""), (None, "one"), (5, passage), (6, "nothing like this")]
    word = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict = {}
    for item, text in items:
        words = word.findall(lower((text or "").encode()))
        for j in range(max(1, len(words) - 9) if words and item else 0):
            windows.setdefault(tuple(words[j : j + 10]), set()).add(item)
    want = {}
    for i, text in found.items():
        own, hit, ids = word.findall(lower(text)), set(), set()
        for window, item in windows.items():
            for j in range(len(own) - len(window) + 1):
                if tuple(own[j : j + len(window)]) == window:
                    hit.update(range(j, j + len(window)))
                    ids |= item
        want[i] = (len(own), len(hit), sorted(ids))
    got = contamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.items) for r in got.collect()} == want


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    taken, size, target = Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 3 * size[s] + 1e-6 for s in target)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(3)).collect())


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(2, 61)}, 101: 100}


def test_archives_round_trip(spark, tmp_path):
    """Payloads that look like records, copies, null and empty ones, repeated pages and pages without an id; all made up."""
    html = ["<p>a</p>\r\n\r\nWARC/1.1\r\n", "é", None, "", "é", "<p>a</p>\r\n\r\nWARC/1.1\r\n", "x" * 100_000, "x" * 100_000]
    rows = [(i, None if i == 1 else f"http://h/{i}\n", h, "clashes") for i, h in enumerate(html)]
    rows += [rows[4], (None, "http://h", "é", ""), (None, None, "alone", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")

    def read(name: str) -> Counter:
        found = archives.read_archives(spark, str(tmp_path / name)).collect()
        return Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found)

    def expected(least: int) -> Counter:
        out: Counter = Counter()
        first = {h or "": i for i, h in reversed(list(enumerate(html)))}
        for i, _, h, _ in rows:
            body = (h or "").encode()
            digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
            again = i is not None and first[h or ""] < i and len(body) >= least
            out[i, len(body), digest, "revisit" if again else "response", first[h or ""] if again else None] += 1
        return out

    for least in (0, 20):
        archives.write_archives(pages, str(tmp_path / f"w{least}"), least_bytes=least)
        assert read(f"w{least}") == expected(least)
    archives.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert not read("none")


def test_url_rules_and_list(spark):
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "a.org", "/x")]
    urls = ["http://A.org/xy", "http://b.a.org/y", "http://org", None, "no url", "http://www.bad.net/p/?utm_source=1#f", "http://bad.net/q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("https://bad.net/p",), (None,)], "url string")
    got = [(r.rule, r.verdict) for r in url_filter.filter_urls(pages, listed, rules).orderBy("page_id").collect()]
    assert got == [("a.org/x", "block"), ("org/", "allow"), *[(None, "allow")] * 3, (None, "block"), (None, "allow")]


def test_urls_without_scheme_match_the_list(spark):
    urls = ["bad.net/p", "http://bad.net/p", "good.net/p", "bad.net/q", "//www.BAD.net/p/", "other.net/a", "http://other.net/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("bad.net/p",), ("https://other.net/a",)], "url string")
    got = url_filter.filter_urls(pages, listed, []).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block", "block", "allow", "allow", "block", "block", "block"]
    assert (got[0].host, got[0].path) == ("", "")


def test_url_filter_keeps_other_columns(spark):
    """Columns named like the helpers of the filter, repeated rows, a long list, and empty tables."""
    names = ["w0", "words", "block", "_url", "page", "listed", "a.b", "verdict"]
    rows = [(f"http://h{i % 60}.net/p", *[i % 60] * len(names)) for i in range(120)]
    pages = spark.createDataFrame(rows, ", ".join(["url string", *(f"`{n}` int" for n in names)]))
    listed = spark.createDataFrame([(f"h{i}.net/p/",) for i in range(0, 5000, 3)], "url string")
    got = url_filter.filter_urls(pages, listed, [url_filter.Rule("allow", "h3.net", "/")])
    assert got.columns == ["url", *names[:-1], "host", "path", "rule", "verdict"]
    want = Counter((f"http://h{i}.net/p", i, "block" if i % 3 == 0 and i != 3 else "allow") for i in range(60) for _ in range(2))
    assert Counter((r.url, r.w0, r.verdict) for r in got.collect()) == want
    assert url_filter.filter_urls(pages.limit(0), listed, []).count() == 0
    assert url_filter.filter_urls(pages, listed.limit(0), []).where("verdict = 'allow'").count() == 120


def nearest_by_search(rows: list[tuple[int, list[int]]], q: int, x: list[int], k: int) -> list[tuple[int, int]]:
    best: dict = {}
    for i, y in rows:
        score = sum(a * b for a, b in zip(x, y))
        best[i] = max(score, best.get(i, score))
    return sorted(((i, score) for i, score in best.items() if i != q), key=lambda r: (-r[1], r[0]))[:k]


def test_vector_search_equals_brute_force(spark, monkeypatch):
    """Ties, copies, a close cluster that holds all results of its members, repeated ids, short and null vectors; then tiny cells and tasks."""
    rng = np.random.default_rng(3)
    x = rng.integers(-9, 9, (400, 6))
    x[50:90] = x[50]
    x[100:150] = [90, 80, -70, 60, 50, 40] + rng.integers(-2, 2, (50, 6))
    rows = [(i, y.tolist()) for i, y in enumerate(x)]
    rows += [rows[7], (8, x[120].tolist()), (500, x[3][:2].tolist())]
    vectors = spark.createDataFrame([(*r, 0) for r in [*rows, (None, [1]), (999, None)]], "id long, vector array<long>, floor int")
    want = {q: nearest_by_search(rows, q, min(y for i, y in rows if i == q), 20) for q in range(160)}

    def check() -> None:
        got: dict = {}
        for r in vector_search.top_products(vectors, vectors.where("id < 160"), 20).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert got == want

    check()
    for module, name, value in ((vector_search, "CELL", 20), (vector_search, "HELD", 100), (vector_search, "QUERIES", 9), (grid, "LEAST_ROWS", 8), (grid, "ROWS", 7)):
        monkeypatch.setattr(module, name, value)
    check()


def test_unusable_embeddings_take_no_part(spark, tmp_path):
    rows = [(0, [0.5, -0.01]), (1, [1.0, None]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, None), (5, [0.99, 0.0]), (20, [-0.001, 2.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {tuple(r) for r in vector_search.nearest_embeddings(spark, str(tmp_path)).collect()}
    assert got == {(0, 1, 5, 32 * 63), (0, 2, 20, -32 - 128), (20, 1, 5, -63), (20, 2, 0, -32 - 128)}


def test_models_on_held_out_documents(spark, sf001):
    """The learnt models, on documents whose labels they have not seen."""
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    quality = text_quality.document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
    assert quality.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98
    toxic = {r.doc_id for r in toxicity.toxic_documents(spark, sf001).collect()}
    clean = {r.doc_id for r in labels.where("toxic = 0").collect()}
    assert toxic and len(toxic & clean) < 0.02 * len(clean)


def test_rare_language_is_learnt(spark, monkeypatch):
    """Invented languages: four texts of one among 3,000 of another, with bounds that the large one exceeds."""
    rng = random.Random(2)
    large, small = ([f"{a}{b}{c}" for a in x for b in "aeiou" for c in x] for x in ("bdgklm", "pqrstvz"))
    rows = [(i, " ".join(rng.choices(large, k=20)), "xx") for i in range(3000)] + [(5000 + i, " ".join(rng.choices(small, k=20)), "yy") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for name, value in {"WORDS": 100, "GRAMS": 60}.items():
        monkeypatch.setattr(language, name, value)
    model = language.fit_language(docs, rows=50)
    seen = spark.createDataFrame(
        [(" ".join(rng.choices(x, k=12)), lang) for x, lang in ((large, "xx"), (small, "yy")) for _ in range(20)]
        + [(None, "und"), ("", "und"), ("12 + 3", "und"), (" ".join(rng.choices(small, k=50_000)), "yy")],
        "text string, want string",
    )
    assert {r.s.lang == r.want for r in seen.select("want", language.language_of("text", model).alias("s")).collect()} == {True}


def test_rare_words_tell_toxic_documents(spark):
    """A word that only three labelled documents hold; all texts are made up for the test."""
    rows = [(i, f"calm {'vile ' if i < 3 else ''}day n{i}", int(i < 3)) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    chain = toxicity.fit_chain(table.select("doc_id", "text"), table.select("doc_id", "toxic"), ("toxic",))
    seen = spark.createDataFrame([(1, "calm vile day"), (2, "calm day")], "doc_id long, text string")
    vile, calm = (r.p.toxic for r in seen.select("doc_id", toxicity.toxicity_scores("text", chain).alias("p")).orderBy("doc_id").collect())
    assert vile >= toxicity.THRESHOLD > calm


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert contamination.contamination(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert mixing.mix_sources(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = text_quality.fit_quality(none, labels)
    assert 0 <= docs.select(text_quality.quality_score("text", model).alias("s")).first().s <= 1
    chain = toxicity.fit_chain(none, labels, ("toxic",))
    assert docs.select(toxicity.toxicity_scores("text", chain).alias("s")).first().s.toxic == 0.5
    model = language.fit_language(none.withColumn("lang", F.lit("en")))
    assert docs.select(language.language_of("text", model).alias("s")).first().s.lang == "und"
    vectors = spark.createDataFrame([], "id long, vector array<long>")
    assert vector_search.top_products(vectors, vectors).count() == 0
