"""Corpus operators against brute force, exact round trips and held-out rows.
All texts, labels, captures and pages here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tablewise.llm import (
    captures, decontamination, pages, perfect_hash, quality, repeated_lines, repeated_passages, segmentation, simhash,
    top_k, toxicity,
)
from tablewise.llm.common import fold, read

DOCS = "doc_id bigint, text string, doc string, found string"


def table(spark, texts, first=0):
    """Documents with two more columns, whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts, first)], DOCS)


def test_top_k_ties_and_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0, 1.0]), (2, [3.0, 1.0]), (3, [3.0, 1.0]), (3, [3.0, 1.0]), (4, None),
            (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [1.0, 2.0, 3.0]), (8, [4e15, 4e15]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    found = top_k.top_k_inner_product(df, F.col("vec_id") == 0, k=3, tile_rows=2, fan_in=2).orderBy("rank")
    assert [tuple(r) for r in found.collect()] == [(0, 1, 8, 12 * 10 ** 15), (0, 2, 1, 5), (0, 3, 2, 5)]
    assert top_k.top_k_inner_product(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 2 ** 64, 10_000, np.uint64))
    assert sorted(perfect_hash.PerfectHash(*perfect_hash.build(keys)).index(keys)) == list(range(len(keys)))


def test_repeated_lines(spark):
    line = "This line is long enough"
    texts = [f"a\n{line}", f" {line.upper()}\t\nb", f"{line}\n{line}\nc", None, "", "short\nshort", "short", "short"]
    got = repeated_lines.drop_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.text, r.n_lines, r.n_dropped) for r in got] == [
        ("a", 2, 1), ("b", 2, 1), (texts[2], 3, 0), ("", 1, 0), ("", 1, 0), ("short\nshort", 2, 0), ("short", 1, 0), ("short", 1, 0)]
    assert got[0].doc == "x" and got[0].found == "y"
    assert repeated_lines.drop_repeated_lines(table(spark, [])).count() == 0


def test_near_fingerprints_find_every_link(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for p in list(prints):
        for changes in (1, 2, 3):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), changes)))
    signed = [p - 2 ** 64 if p >> 63 else p for p in prints]
    pairs = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "print bigint")).distinct()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2 ** 64).bit_count() <= 2}
    assert {tuple(r) for r in pairs.collect()} == want


def test_near_fingerprints_are_not_broadcast(spark, capsys):
    """Few fingerprints make many keys, which must not meet on the driver."""
    simhash.near_fingerprints(spark.range(1000).select(F.xxhash64("id").alias("print"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = table(spark, [text, text.upper(), "another text of a few words", None, ""])
    assert {r.doc_id for r in simhash.keep_one_of_each_group(docs).collect()} == {0, 2, 3}


def test_rows_that_share_an_id_stay_in_their_own_groups(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(50)) for w in "ab")
    docs = table(spark, [one, two]).union(table(spark, [two, two.upper(), two])).union(table(spark, [two]))
    got = simhash.keep_one_of_each_group(docs).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(0, one), (0, two)]


@pytest.mark.parametrize("chunks", [1, 6])
def test_repeated_passages_match_brute_force(spark, chunks):
    rng = random.Random(5)
    words = lambda n: " ".join(rng.choice(["é", "ab", "cde", "fghi"]) + str(rng.randrange(10 ** 6)) for _ in range(n))
    common = words(60)
    texts = [words(30) + common + words(5), words(7) + common, words(50), "a" * 450, None, "", common[:150],
             common[100:420], "x" + common[180:390] + words(20)]
    texts += [texts[2]] * 3
    raw = [(t or "").encode() for t in texts]
    starts = [[t[i:i + 200] for i in range(len(t) - 199)] for t in raw]
    flat = [w for s in starts for w in s]
    count = {w: flat.count(w) for w in set(flat)}
    docs = table(spark, texts).repartition(chunks, "doc_id")
    got = repeated_passages.drop_repeated_passages(docs).orderBy("doc_id").collect()
    assert len(got) == len(texts) and repeated_passages.drop_repeated_passages(docs.limit(0)).count() == 0
    for t, windows, row in zip(raw, starts, got):
        gone = np.zeros(len(t), bool)
        for i, w in enumerate(windows):
            if count[w] > 1:
                gone[i:i + 200] = True
        assert bytes(row.kept) == np.frombuffer(t, np.uint8)[~gone].tobytes()
        assert row.n_removed == gone.sum()


def test_passages_are_named_in_small_pieces():
    """However much text a task reads, it holds few positions at once, and loses none."""
    rng = np.random.default_rng(8)
    texts = [rng.integers(97, 123, 400_000, np.uint8).tobytes().decode() for _ in range(60)]
    docs = (pd.DataFrame({"doc": [i], "text": [text], "ask": [None]}) for i, text in enumerate(texts))
    held = [frame["at"].map(len).sum() // 4 for frame in repeated_passages._name_positions(200, 5)(docs)]
    assert max(held) < 1_100_000
    assert sum(held) == sum(len(repeated_passages._sampled(np.frombuffer(t.encode(), np.uint8), 200)[0]) for t in texts)


@pytest.mark.parametrize("score, label, folds, out", [
    (quality.score_quality, "quality", 3, 1), (toxicity.score_toxicity, "toxic", 5, 0)])
def test_held_out_accuracy(spark, score, label, folds, out):
    docs, labels = (read(spark, data_dir("sf0.1"), t) for t in ("documents", "labels"))
    rows = (score(docs.select("doc_id", "text"), labels, fold("doc_id", folds) != out).join(labels, "doc_id")
            .where(fold("doc_id", folds) == out).select("score", label).toPandas())
    right = (rows["score"] >= 0.5) == (rows[label] == 1)
    assert right[rows[label] == 1].mean() > 0.85 and right[rows[label] == 0].mean() > 0.9


def test_swapped_groups_score_alike():
    own = [([0, 1], [0, 2], 1)] * 20 + [([2], [1], 0)] * 20 + [([0], None, 1)] * 5 + [([], None, 0)] * 5
    change = lambda penalty: abs(np.diff(toxicity.fit_toxicity(own, 3, penalty=penalty)[0][1:])[0])
    assert change(10.0) < 0.2 * change(0.0)


def test_block_max_wand_finds_all_above_threshold():
    rng = random.Random(7)
    texts = [[rng.choice("abcdefghijklmnopqrst") for _ in range(8)] for _ in range(80)]
    index = decontamination.Bm25Index(texts, block=4)
    for _ in range(50):
        query = set(rng.sample("abcdefghijklmnopqrst", 9))
        scores = [sum(dict(zip(*index.postings[w])).get(i, 0.0) for w in query) for i in range(80)]
        assert index.search(query, 0.6).keys() == {i for i, s in enumerate(scores) if s >= 0.6}


def test_benchmark_items_are_found(spark):
    items = spark.createDataFrame([(1, "What is the tallest hill of this small made up land", "The old green hill"),
                                   (2, None, None)], "item_id bigint, question string, answer string")
    filler = " ".join(f"word{i}" for i in range(300))
    whole = "What is the tallest hill of this small made up land? The old green hill."
    docs = table(spark, [f"{filler} {whole} {filler}", filler, whole[:52] + " nobody knows", None, ""])
    assert [(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, items).collect()] == [(0, 1)]


def test_segmentations_are_distinct_and_decode():
    model = segmentation.PieceModel(segmentation.model_file(folder=os.environ["TOKENIZER_DIR"]))
    texts = ["the", "Hello  world\n\tagain ", "", "\0x 梦🙂é ▁", "a" * 3000]
    for text, found in zip(texts, segmentation.sample_segmentations(model, texts, [1, 2, 3, 4, 5], 3)):
        assert len({tuple(p) for p, _, _ in found}) == len(found) >= 1
        assert all(model.processor.decode(p.tolist()) == text.replace("▁", " ") for p, _, _ in found)
    many = segmentation.sample_segmentations(model, ["Hello wor"] * 5000, [int(hashlib.md5(b"%d" % i).hexdigest()[:15], 16) for i in range(5000)], 3)
    assert np.mean([sum(np.exp(a) / b for _, a, b in found) for found in many]) == pytest.approx(1, abs=0.01)
    first = [tuple(found[0][0]) for found in many]
    chance = {tuple(p): np.exp(a) for found in many for p, a, _ in found}
    assert all(abs(first.count(p) / 5000 - c) < 0.03 for p, c in chance.items())


def test_runs_of_spaces_are_segmented_in_all_ways():
    model = segmentation.PieceModel(segmentation.model_file(folder=os.environ["TOKENIZER_DIR"]))
    known = {model.processor.id_to_piece(i) for i in range(model.processor.get_piece_size())}
    ways = lambda t: 1 if not t else sum(ways(t[n:]) for n in range(1, len(t) + 1) if t[:n] in known)
    text = "a    b"
    found = segmentation.sample_segmentations(model, [text], [1], 100)[0]
    assert len({tuple(p) for p, _, _ in found}) == len(found) == ways("▁" + text.replace(" ", "▁"))
    assert sum(np.exp(chance) for _, chance, _ in found) == pytest.approx(1)
    assert tuple(model.processor.encode(text)) in {tuple(p) for p, _, _ in found}


def test_decoded_pieces_equal_the_text(spark):
    model = segmentation.model_file(folder=os.environ["TOKENIZER_DIR"])
    texts = ["Hello   world\n\tagain ", "", "梦🙂é", " x\n\n    y"]
    samples = segmentation.segment(table(spark, texts), model).select("text", F.explode("samples.pieces").alias("pieces"))
    rows = segmentation.decode(samples, model).collect()
    assert {r.text for r in rows} == set(texts) and all(r.decoded == r.text for r in rows)
    assert segmentation.decode(samples.select(F.lit(None).cast("array<int>").alias("pieces")), model).first().decoded is None
    found = segmentation.document_segmentations(spark, data_dir("odd")).select("restored").collect()
    assert found and all(r.restored for r in found)


def test_pieces_decode_as_in_the_library():
    model = segmentation.PieceModel(segmentation.model_file())
    for text in ["", " ", "Two  words", "  é\n\t中 \U0001f600 ", "x" * 5000, "a\0b", "<s> </s> <unk>"]:
        ids = np.array(model.processor.encode(text), np.int64)
        assert model.decode(ids) == model.processor.decode(ids.tolist()) == text


def test_template_of_a_host(spark):
    page = lambda i: (f"<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class=main><h2>Title {i}</h2>"
                      f"<p>Text&nbsp;{i} &amp; <b>more</b> text<p>Shared offer</div><div class='comment-list'>nice</div>"
                      "<script>var a='<p>';</script></body></html>")
    rows = [(i, f"http://Host.example/{i}", page(i)) for i in range(12)] + [(12, None, "<p>alone"), (13, "http://b.example", None)]
    got = pages.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).orderBy("page_id").collect()
    assert got[3].text == "Title 3\nText 3 & more text"
    assert (got[12].text, got[13].text) == ("alone", "")


def texts_of(spark, htmls):
    rows = [(i, f"http://host.example/{i}", html) for i, html in enumerate(htmls)]
    df = spark.createDataFrame(rows, "page_id int, url string, html string")
    return [r.text for r in pages.extract_main_text(df, keep_shared=True).orderBy("page_id").collect()]


def test_copies_of_a_page_keep_their_text(spark):
    page = "<body><div class=post><h1>Title</h1><p>The text</div></body>"
    assert texts_of(spark, [page] * 12) == ["Title\nThe text"] * 12
    dated = [f"<body><div><div class=date>{i}</div><div class=post><p>One long text that stays the same</div></div>" for i in range(12)]
    assert texts_of(spark, dated)[5] == "5\nOne long text that stays the same"


def test_shared_headings_and_short_leads_stay(spark):
    page = lambda i: (f"<body><div>Teaser</div><article><h1>Title {i}</h1><p class=by>By Ann<p class=lead>Lead {i}</p>"
                      f"<div class=body><p>{f'Long text {i} ' * 50}</div></article></body>")
    got = texts_of(spark, [page(i) for i in range(12)])
    assert got[7].startswith("Title 7\nBy Ann\nLead 7\nLong text 7 ")
    column = lambda i: f"<body><div>Teaser</div><article><h1>The column</h1><div class=body><p>Text {i} of it</div></article>"
    assert texts_of(spark, [column(i) for i in range(12)])[4] == "The column\nText 4 of it"


def test_odd_pages_leave_the_slot_of_a_host(spark):
    page = lambda i: f"<body><div class=x>Teaser</div><div class=y><h1>Title {i}</h1><p>Text {i}</div></body>"
    odd = ["", "<body><p>Another layout", "<body><div class=x>Own words</div><div class=y>Text</div>"]
    got = texts_of(spark, [page(i) for i in range(120)] + odd)
    assert got[:120] == [f"Title {i}\nText {i}" for i in range(120)]
    assert got[120:] == ["", "Another layout", "Own words\nText"]


def test_classes_of_a_template(spark):
    """Notices without telling names, on small hosts, on some pages only and in another order."""
    part = lambda i: f"<div class=a><p>Title {i}</p><p>{f'Text {i} ' * (i + 3)}</p></div>"
    texts = [f"Title {i}\n{f'Text {i} ' * (i + 3)}".strip() for i in range(12)]
    assert texts_of(spark, [f"<body><div class=x>House rules</div>{part(i)}" for i in range(4)]) == texts[:4]
    some = [f"<body><div class=h>Our town</div>{'<div class=x><b>New</b> <i>offer</i></div>' if i % 4 else ''}{part(i)}<div class=f>End" for i in range(12)]
    assert texts_of(spark, some) == texts
    turned = texts_of(spark, some[:11] + [f"<body><div class=f>End</div>{part(11)}<div class=h>Our town"])
    assert turned == texts[:11] + [f"End\n{texts[11]}\nOur town"]


def test_order_makes_a_class_valid():
    template = pages.Template([[1, 2], [3, 4, 5]])
    assert template.fit([1, 3, 4, 5, 9, 3, 4, 5, 2]) == {1, 2, 3, 4, 5}
    assert template.fit([1, 3, 5, 4, 2]) == {1, 2}
    assert template.fit([2, 1, 3, 4]) == set() == template.fit([])


def test_pages_with_clashing_columns_and_none(spark):
    df = spark.createDataFrame([(1, "http://a.example/", "<p>One", "old", 5), (1, "http://a.example/", "<p>One", "old", 5), (2, None, None, None, None)],
                               "page_id int, url string, html string, text string, host int")
    got = pages.extract_main_text(df)
    assert got.columns == df.columns and sorted(map(tuple, got.select("page_id", "text", "host").fillna(0).collect())) == [(1, "One", 5)] * 2 + [(2, "", 0)]
    assert pages.extract_main_text(df.limit(0)).count() == 0


def test_revisits(spark):
    schema = ("record_id bigint, url string, captured_at timestamp, record_type string, status int,"
              " headers array<struct<name:string,value:string>>, body string")
    day = lambda n: __import__("datetime").datetime(2024, 1, n)
    rows = [(1, "http://a.example/x?b=1&a=2", day(1), "response", 200, [("ETag", "1"), ("Content-Length", "5"), ("Date", "1")], "first"),
            (2, "https://www.A.example/x/?a=2&b=1#top", day(2), "revisit", 304, [("etag", 'W/1'), ("Content-Length", "0"), ("Date", "2")], None),
            (3, "http://a.example/x?a=2&b=1", day(3), "response", 200, [("ETag", "2")], "second"),
            (4, "http://a.example/x?a=2&b=1", day(4), "revisit", 304, [("ETag", "1")], None),
            (5, "http://b.example/", day(4), "revisit", 304, None, None), (6, None, day(1), "revisit", 304, None, None)]
    got = {r.record_id: r for r in captures.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {k: (r.outcome, r.response_id, r.body) for k, r in got.items()} == {
        2: ("resolved", 1, "first"), 4: ("mismatch", 3, None), 5: ("missing", None, None)}
    assert {h.name.lower(): h.value for h in got[2].headers} == {"etag": "W/1", "content-length": "5", "date": "2"}


def test_urls_without_slashes_have_keys_of_their_own(spark):
    urls = ["http://example.com/a", " Example.com/a/ ", "www.example.com:80/a#x", "example.com/b", "urn:isbn:1", " urn:isbn:2", "", None]
    keys = spark.createDataFrame([(u,) for u in urls], "url string").select(captures.canonical_url(F.col("url"))).collect()
    assert [k[0] for k in keys] == ["example.com/a"] * 3 + ["example.com/b", "urn:isbn:1", "urn:isbn:2", "", None]
