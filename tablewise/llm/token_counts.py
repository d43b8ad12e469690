"""Counting the tokens of texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablewise.llm.common import read
from tablewise.llm.segmentation import model_file

# Unicode's White_Space characters, which Python's own \s exceeds by four controls
_WHITE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_BATCH_CHARS = 4_000_000
_NEVER = np.int32(2 ** 31 - 1)


class TokenCounter:
    """Token counts for a ``tokenizers`` JSON file with byte-level BPE whose
    pre-tokens hold no white space.

    The library normalises and splits the text; the merges run here. Added
    tokens written out in a text count as one token each, as they do there.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.inner, self.last = np.full((2, 512), -1, np.int64)  # byte-level letters lie below 512
        for letter in range(512):
            self.inner[letter] = vocab.get(chr(letter), -1)
            self.last[letter] = vocab.get(chr(letter) + suffix, -1)
        self.size = len(vocab)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.joined = np.array([vocab[a + b] for a, b in merges], np.int64)
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NEVER)

    def merged_lengths(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How many symbols are left of each sequence when no pair can merge.

        The sequences lie end to end in ``symbols``. In each step every sequence
        merges all places of its own lowest-ranked pair; of overlapping places
        every second one. Sequences without a pair to merge leave the arrays.
        """
        left = lengths.copy()
        names = np.flatnonzero(lengths > 1)
        inside = np.repeat(lengths > 1, lengths)
        symbols, lengths = symbols[inside], lengths[names]
        ends = np.cumsum(lengths) - 1
        rank = np.append(self._rank(symbols[:-1], symbols[1:]), _NEVER)[:len(symbols)]
        rank[ends] = _NEVER
        while len(names):
            lowest = np.minimum.reduceat(rank, ends - lengths + 1)
            at = np.flatnonzero((rank == np.repeat(lowest, lengths)) & (rank != _NEVER))
            run = np.arange(len(at)) - np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[run % 2 == 0]
            symbols[at] = self.joined[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            rank[at] = rank[at + 1]  # _NEVER at the end of a sequence, else set below
            gone = np.bincount(np.searchsorted(ends, at), minlength=len(names))
            lengths = lengths - gone
            left[names] = lengths
            alive = (lowest != _NEVER) & (lengths > 1)
            keep &= np.repeat(alive, lengths + gone)
            place = np.cumsum(keep) - 1
            changed = place[at[keep[at]]]
            symbols, rank, names, lengths = symbols[keep], rank[keep], names[alive], lengths[alive]
            ends = np.cumsum(lengths) - 1
            last = np.zeros(len(symbols), bool)
            last[ends] = True
            fresh = np.concatenate([changed, changed[changed > 0] - 1])
            fresh = fresh[~last[fresh]]
            rank[fresh] = self._rank(symbols[fresh], symbols[fresh + 1])
        return left

    def _words(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; no word holds white space."""
        text = self.tokenizer.normalizer.normalize_str(" ".join(words)) if self.tokenizer.normalizer else " ".join(words)
        tokens = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        if not tokens:
            return np.zeros(len(words), np.int64)
        lengths = np.fromiter((len(t[0]) for t in tokens), np.int64, len(tokens))
        begins = np.fromiter((t[1][0] for t in tokens), np.int64, len(tokens))
        letters = np.frombuffer("".join(t[0] for t in tokens).encode("utf-32-le"), np.uint32)
        symbols, ends = self.inner[letters], np.cumsum(lengths) - 1
        symbols[ends] = self.last[letters[ends]]
        known = symbols >= 0  # a letter without an entry gives no token
        lengths = np.add.reduceat(known.astype(np.int64), ends - lengths + 1)
        counts = np.zeros(len(tokens), np.int64)
        counts[lengths > 0] = self.merged_lengths(symbols[known], lengths[lengths > 0])
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
        return np.bincount(np.searchsorted(spaces, begins), counts, len(words)).astype(np.int64)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; every different word is merged once."""
        added, words, sizes = [], [], []
        for text in texts:
            text, found = self.added.subn(" ", text)
            some = [w for w in _WHITE.split(text) if w]
            added.append(found)
            sizes.append(len(some))
            words += some
        total = np.array(added, np.int64)
        if words:
            different: dict[str, int] = {}
            codes = np.fromiter((different.setdefault(w, len(different)) for w in words), np.int64, len(words))
            each = self._words(list(different))[codes]
            total += np.bincount(np.repeat(np.arange(len(texts)), sizes), each, len(texts)).astype(np.int64)
        return total


def token_count(text: Column, definition: str) -> Column:
    """Number of tokens of a text column under the tokenizer that the JSON text
    ``definition`` describes, without tokens added around the text. A null text
    counts as empty. Whole texts count, whatever their length."""
    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(definition)
        for batch in batches:
            ends = np.cumsum(batch.str.len().to_numpy(np.int64)) // _BATCH_CHARS
            yield pd.Series(np.concatenate([np.zeros(0, np.int64), *(
                counter.count(part.tolist()) for _, part in batch.groupby(ends))]))

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, definition: str, text_col: str = "text", limit: int = 2048) -> DataFrame:
    """``docs`` with the columns ``n_bytes`` of the text in UTF-8, ``n_tokens`` and
    ``over_limit``, which tells whether the text has more than ``limit`` tokens.
    Columns of these names are replaced; all others and all rows stay. Nothing is
    shuffled, and a lost task counts its own rows again."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": token_count(text, definition)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its bytes, its tokens in a lower-case English vocabulary, and
    whether it exceeds a context of 2,048 tokens."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, model_file("word_bpe_49k.json").decode()).select("doc_id", "n_bytes", "n_tokens", "over_limit")
