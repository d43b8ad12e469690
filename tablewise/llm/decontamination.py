"""Finding documents that hold items of a benchmark."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewise.llm.common import read

_WORD = re.compile(r"\w+")
_HITS = "doc bigint, item bigint, score double, question_overlap double, answer_overlap double"


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _shingles(sequence: list[str], size: int) -> set[tuple[str, ...]]:
    return set(zip(*(sequence[i:] for i in range(size))))


def overlap(part: list[str], document: list[str], size: int = 5) -> float:
    """Share of the part's word shingles that the document holds; 1 for none.
    A part shorter than a shingle counts as one."""
    if not part:
        return 1.0
    size = min(size, len(part))
    own = _shingles(part, size)
    return len(own & _shingles(document, size)) / len(own)


class Bm25Index:
    """Inverted index of short texts. An impact is a BM25 weight as a share of
    what the text scores against itself, so 1 means that all its words are there.
    Postings are cut into blocks of ``block`` texts that know their largest
    impact."""

    def __init__(self, texts: list[list[str]], block: int = 16, k1: float = 1.2, b: float = 0.75):
        holding = Counter(w for t in texts for w in set(t))
        mean = sum(map(len, texts)) / max(1, len(texts))
        self.block = block
        self.postings: dict[str, tuple[list[int], list[float]]] = defaultdict(lambda: ([], []))
        for i, text in enumerate(texts):
            weights = {w: math.log(1 + (len(texts) - holding[w] + 0.5) / (holding[w] + 0.5)) * n * (k1 + 1)
                       / (n + k1 * (1 - b + b * len(text) / mean)) for w, n in Counter(text).items()}
            whole = sum(weights.values())
            for w, weight in weights.items():
                self.postings[w][0].append(i)
                self.postings[w][1].append(weight / whole)
        self.postings = dict(self.postings)
        self.most = {w: max(impacts) for w, (_, impacts) in self.postings.items()}
        self.blocks: dict[str, dict[int, float]] = {}
        # the largest impacts again, in at most 200 groups of texts, as rows to add up
        groups = min(200, max(1, len(texts)))
        self.row = {w: i for i, w in enumerate(self.postings)}
        self.bounds = np.zeros((len(self.row), groups), np.float32)
        for w, (ids, impacts) in self.postings.items():
            best: dict[int, float] = {}
            for i, impact in zip(ids, impacts):
                best[i // block] = max(best.get(i // block, 0.0), impact)
            self.blocks[w] = best
            np.maximum.at(self.bounds[self.row[w]], np.array(ids) * groups // len(texts), impacts)

    def may_reach(self, rows: set[int], threshold: float) -> bool:
        """Whether the words of these rows can reach the threshold in any group."""
        return bool(rows) and self.bounds[list(rows)].sum(axis=0).max() >= threshold - 1e-5

    def search(self, query: Iterable[str], threshold: float) -> dict[int, float]:
        """All texts that score at least ``threshold``, by block-max WAND."""
        lists = [[self.postings[w][0][0], 0, w] for w in query if w in self.postings]
        found: dict[int, float] = {}

        def forward(cursor: list, to: int) -> None:
            ids = self.postings[cursor[2]][0]
            cursor[1] = bisect_left(ids, to, cursor[1])
            cursor[0] = ids[cursor[1]] if cursor[1] < len(ids) else math.inf

        while lists:
            lists.sort()
            bound, last = 0.0, -1
            for last, cursor in enumerate(lists):
                bound += self.most[cursor[2]]
                if bound >= threshold:
                    break
            else:
                break
            pivot = lists[last][0]
            while last + 1 < len(lists) and lists[last + 1][0] == pivot:
                last += 1
            at = pivot // self.block
            if sum(self.blocks[c[2]].get(at, 0.0) for c in lists[:last + 1]) < threshold:
                target = (at + 1) * self.block
                if last + 1 < len(lists):
                    target = min(target, lists[last + 1][0])
            else:
                score = sum(self.postings[c[2]][1][bisect_left(self.postings[c[2]][0], pivot, c[1])]
                            for c in lists[:last + 1]
                            if self.blocks[c[2]].get(at) and self._holds(c, pivot))
                if score >= threshold:
                    found[pivot] = score
                target = pivot + 1
            for cursor in lists[:last + 1]:
                forward(cursor, target)
            lists = [c for c in lists if c[0] < math.inf]
        return found

    def _holds(self, cursor: list, text: int) -> bool:
        ids = self.postings[cursor[2]][0]
        at = bisect_left(ids, text, cursor[1])
        return at < len(ids) and ids[at] == text


def _searcher(items: list[tuple[int, list[str], list[str]]], step: int, threshold: float, least: float):
    """Looks every passage of ``2 * step`` words up, a new one beginning every
    ``step`` words. Items longer than a step are indexed in parts, so each
    indexed text fits whole into some passage."""
    parts, owner = [], []
    for i, (_, question, answer) in enumerate(items):
        whole = question + answer
        for at in range(0, len(whole), step):
            parts.append(whole[at:at + step])
            owner.append(i)
    index = Bm25Index(parts)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc"], batch["text"]):
                sequence = words(text)
                rows = list(map(index.row.get, sequence))
                steps = [set(rows[at:at + step]) - {None} for at in range(0, len(rows), step)]
                scores: dict[int, float] = {}
                for at, own in enumerate(steps):
                    # most passages end here, before any list is opened
                    if index.may_reach(own.union(*steps[at + 1:at + 2]), threshold):
                        passage = set(sequence[at * step:(at + 2) * step])
                        for part, score in index.search(passage, threshold).items():
                            scores[owner[part]] = max(scores.get(owner[part], 0.0), score)
                for i, score in scores.items():
                    item, question, answer = items[i]
                    q, a = overlap(question, sequence), overlap(answer, sequence)
                    if min(q, a) >= least:
                        out.append((doc, item, score, q, a))
            yield pd.DataFrame(out, columns=["doc", "item", "score", "question_overlap", "answer_overlap"])
    return search


def benchmark_matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", threshold: float = 0.5, least_overlap: float = 0.8,
                      step: int = 64, block_chars: int = 8_000_000) -> DataFrame:
    """``(doc_id, item_id, score, question_overlap, answer_overlap)`` for each
    document that holds a benchmark item.

    ``items`` has the columns ``item_col``, ``question`` and ``answer``. Every
    passage of every document queries a BM25 index of the items; each one found
    is verified on the whole document, which must hold 80 % of the five-word
    shingles of the question and of the answer.

    The index goes to all tasks, so its size is bounded: items are dealt into
    blocks of about ``block_chars`` characters, with a pass over the documents for
    each. Benchmarks are small; a usual one is a single block. Rows without an id
    and texts without words match nothing, nor do items without words. Rows with
    the same ids give one match, with the best figures.
    """
    items = items.select(F.col(item_col).cast("long").alias("item"), "question", "answer").where("item IS NOT NULL")
    chars = items.agg(F.sum(F.length(F.concat_ws(" ", "question", "answer")))).head()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where(
        "doc IS NOT NULL AND text IS NOT NULL")
    found = None
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item", "question"), F.lit(blocks)) == block).distinct()
        listed = [(r[0], words(r[1]), words(r[2])) for r in some.orderBy("item", "question", "answer").collect()]
        search = _searcher([x for x in listed if x[1] or x[2]], step, threshold, least_overlap)
        hits = rows.mapInPandas(search, _HITS)
        found = hits if found is None else found.union(hits)
    return found.groupBy(F.col("doc").alias("doc_id"), F.col("item").alias("item_id")).agg(
        *[F.max(c).alias(c) for c in ("score", "question_overlap", "answer_overlap")])


def question_and_answer(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Benchmark texts with the last sentence as the answer to what stands before."""
    last = F.regexp_extract(text_col, r"(?s)^(.*[.!?]\s+)?(.*)$", 2)
    return benchmark.select(item_col, F.regexp_extract(text_col, r"(?s)^(.*[.!?]\s+)?(.*)$", 1).alias("question"),
                            last.alias("answer"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return benchmark_matches(read(spark, data_dir, "documents"),
                             question_and_answer(read(spark, data_dir, "benchmark")))
