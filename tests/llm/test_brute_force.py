"""Corpus operators against plain loops on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import time
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tablewise.llm import captures, pages, perfect_hash, quality, repeated_lines, top_k, toxicity


def test_top_k_over_many_shards(spark):
    rng = np.random.default_rng(5)
    rows = [(int(i), [float(x) for x in rng.integers(-3, 4, 4)]) for i in rng.permutation(400)]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    got = top_k.top_k_inner_product(df, F.col("vec_id") % 7 == 0, k=4, tile_rows=30, fan_in=3).collect()
    expected = []
    for q, v in rows:
        if q % 7 == 0:
            best = sorted((-int(np.dot(v, w)), i) for i, w in rows if i != q)[:4]
            expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_repeated_lines_in_hundreds_of_documents(spark):
    rng = random.Random(4)
    lines = [f"{'Line' if i % 2 else 'line'} number {i:05d} of the pool" for i in range(60)] + ["short", ""]
    texts = {i: "\n".join(rng.choice([" ", ""]) + rng.choice(lines) for _ in range(rng.randrange(1, 6))) + "\nfooter of every document"
             for i in range(700)}
    key = lambda line: line.strip(" \t\n\x0b\f\r").lower()
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    for least in (3, 50, 300):
        got = repeated_lines.drop_repeated_lines(df, least_docs=least, shard_lines=7, task_lines=100).collect()
        goes = lambda line, i: len(key(line)) >= 20 and len(holders[key(line)]) >= least and i != max(holders[key(line)])
        assert {r.doc_id: r.text for r in got} == {
            i: "\n".join(x for x in text.split("\n") if not goes(x, i)) for i, text in texts.items()}


def test_keys_that_share_a_number_have_places_of_their_own():
    keys = np.array([(a, b) for a in range(40) for b in range(40)], np.uint64)
    assert sorted(perfect_hash.PerfectHash(*perfect_hash.build(keys)).index(keys)) == list(range(1600))


def test_revisits_of_urls_that_fill_many_ranges(spark):
    rng = random.Random(6)
    schema = ("record_id bigint, url string, captured_at timestamp, record_type string, status int,"
              " headers array<struct<name:string,value:string>>, body string, outcome string")
    rows = []
    for i in range(1500):
        url = f"http://a.example/{rng.choice('xxxxxxxxyz')}"
        full = rng.random() < 0.02
        tag = rng.choice(["1", "1", "2", None])
        rows.append((i, url, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rng.randrange(900)), "response" if full else "revisit",
                     200 if full else 304, [("ETag", tag)] if tag else [], f"body {i}" if full else None, "own"))
    expected = {}
    for i, url, at, kind, _, headers, _, _ in rows:
        if kind == "revisit":
            before = [(r[2], r[0], r) for r in rows if r[3] == "response" and r[1] == url and r[2] < at]
            base = max(before)[2] if before else None
            both = base and headers and base[5]
            fate = "missing" if not base else "unverified" if not both else "resolved" if headers == base[5] else "mismatch"
            expected[i] = (fate, base and base[0], base[6] if fate == "resolved" else None)
    df = spark.createDataFrame(rows + rows[:50], schema)
    got = captures.resolve_revisits(df).collect()
    assert {r.record_id: (r.outcome, r.response_id, r.body) for r in got} == expected and len(got) == len(expected)
    assert captures.resolve_revisits(df.limit(0)).count() == 0


def test_names_that_mislead_leave_the_article():
    read = lambda html: pages.main_text(html, pages.Template())
    nav, article = "<nav>Menu</nav>", "<h1>Title</h1><p>The text of it</p>"
    for begin, end in (('<div class="layout no-sidebar">', "</div>"), ("<form>", "</form>"), ('<section id="social-science">', "</section>")):
        assert read(f"<body>{nav}{begin}{article}{end}<footer>End</footer>") == "Title\nThe text of it"
    assert read(f"{nav}<footer>Only a footer</footer>") == ""
    assert read(f"<main>{article}</main><div class='comments'>{'Much longer. ' * 50}</div>") == "Title\nThe text of it"
    assert read('<p title="a>b">One<a href="x"">two</a>') == "Onetwo"


def test_broken_markup_takes_linear_time():
    for part in ("<a ", "<!-- ", '<a x="', "<a '", "<", "<!", "<a x= "):
        began = time.process_time()
        pages.main_text("<p>Text</p>" + part * 200_000, pages.Template())
        assert time.process_time() - began < 5


def test_scores_leave_other_columns_alone(spark):
    rng = random.Random(8)
    good, bad = "The river runs past the old mill and turns. ", "BUY now!!! click $$$ "
    rows = [(i, (good if i % 2 else bad) * rng.randrange(2, 9), 0.25, "own") for i in range(200)]
    rows += [(900, None, 0.25, "own"), (901, "", 0.25, "own"), (901, "", 0.25, "own")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score double, x string")
    labels = spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(0, 200, 3)] + [(7, None, None)], "doc_id bigint, quality int, toxic int")
    for score in (quality.score_quality, toxicity.score_toxicity):
        got = score(docs, labels, F.lit(True), score_col="new").collect()
        assert len(got) == len(rows) and all(r.score == 0.25 and r.x == "own" and 0 <= r.new <= 1 for r in got)
        assert score(docs, labels, F.lit(True)).columns == docs.columns[:2] + ["score", "x"]
        assert score(docs.limit(0), labels, F.lit(True)).count() == 0


def test_swapped_identity_terms_score_alike(spark):
    """Insults name one group more often than others, which by itself is no insult."""
    rng = random.Random(9)
    groups = [row[0] for row in toxicity.IDENTITY_TERMS][:2] + [toxicity.IDENTITY_TERMS[0][1]]
    texts = []
    for i in range(600):
        rude = i % 2
        group = groups[0] if rng.random() < (0.9 if rude else 0.1) else groups[2]
        texts.append((i, f"{'you stupid ' if rude and rng.random() < 0.7 else 'the kind '}{group} people of {rng.choice('abcdef')} town"))
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id bigint, toxic int")
    neutral = spark.createDataFrame([(1000, f"the kind {groups[0]} people"), (1001, f"the kind {groups[2]} people"),
                                     (1002, f"you stupid {groups[2]} people")], docs.schema)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs.union(neutral), labels, F.lit(True)).where("doc_id >= 1000").collect()}
    assert abs(got[1000] - got[1001]) < 0.1 and got[1002] > max(got[1000], got[1001]) + 0.2
