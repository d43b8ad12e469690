"""Token counts against the tokenizer library. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from tablewise.llm import token_counts
from tablewise.llm.common import read
from tablewise.llm.segmentation import model_file

DEFINITION = model_file("word_bpe_49k.json").decode()


def library(texts):
    return [len(e.ids) for e in Tokenizer.from_str(DEFINITION).encode_batch(texts, add_special_tokens=False)]


def test_counts_equal_the_library_on_odd_characters():
    rng = random.Random(1)
    parts = [*"aab  '9.!\n\t\0`<|>", "<|endoftext|>", "<|startoftext|>", "'re", "aaaa", "lol",
             *(chr(c) for c in (0x1C, 0x1F, 0x85, 0xA0, 0xDF, 0x130, 0x3A3, 0x301, 0x1680, 0x180E, 0x200B, 0x2028, 0x202F,
                                0x3000, 0x4E2D, 0xFEFF, 0x1F600, 0x212A, 0x1E9E))]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(5000)]
    texts += ["", "a" * 100_001, "lolo" * 5000, "word " * 50_000]
    assert token_counts.TokenCounter(DEFINITION).count(texts).tolist() == library(texts)


def test_overlapping_pairs_merge_from_the_left():
    counter = token_counts.TokenCounter(DEFINITION)
    assert counter.merged_lengths(np.zeros(0, np.int64), np.zeros(0, np.int64)).tolist() == []
    assert counter.count(["aaa", "aaaaa", "x"]).tolist() == library(["aaa", "aaaaa", "x"])


def test_documents_with_nulls_repeats_and_clashing_columns(spark, sf001):
    rows = [(1, None, "own"), (2, "", "own"), (3, "Two words", "own"), (3, "Two words", "own"), (4, "é " * 3000, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_tokens string")
    got = token_counts.count_tokens(docs, DEFINITION).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_tokens, r.over_limit) for r in got] == [
        (0, 0, False), (0, 0, False), (9, 2, False), (9, 2, False), (9000, 3000, True)]
    assert token_counts.count_tokens(docs.limit(0), DEFINITION).count() == 0
    texts = {r.doc_id: r.text for r in read(spark, sf001, "documents").collect()}
    found = {r.doc_id: r.n_tokens for r in token_counts.document_tokens(spark, sf001).collect()}
    assert found == dict(zip(texts, library([t or "" for t in texts.values()])))
