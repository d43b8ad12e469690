"""Removal of passages that occur more than once in a corpus.

Sorting the suffixes of all texts would put repeated passages side by side. Only
the first ``length`` bytes of a suffix matter here, so a difference cover does
with a small part of them: positions whose remainder modulo 133 is one of twelve.
The remainders' differences cover all numbers below 133, so for any two equal
passages some shift below 133 leads from both to sampled positions.

A sampled position has two names: the short one of the bytes that every passage
in reach of it holds, and the wide one of all that these passages hold together.
Equal passages have samples with equal short names. If the wide names are equal
too, all passages in reach are repeated. Only where they differ, at the ends of
repeated text, are single passages named and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablewise.llm.common import read, stored

# A perfect difference set: each number from 1 to 132 is one difference modulo 133.
_PERIOD, _COVER = 133, (1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121)
# Positions that are named at once, that a bucket holds, and that a part of the documents
# has. Comparing takes some 100 bytes for each, whatever the size of the corpus.
_CHUNK, _BUCKET, _PART = 1_000_000, 1_000_000, 2_000_000
_PACKED = "part bigint, docs binary, at binary, state binary"
# What is known of a position: its passages are repeated; they need names of their
# own; it takes part in no more comparisons; it is that of a single passage.
_GONE, _ASK, _DONE, _SINGLE = 1, 2, 4, 8
_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(200).integers(0, 2 ** 64, 256, np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]))


_UP, _DOWN = (_powers(b, 1 << 16) for b in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2 ** 64)))


def _names(text: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit names of the bytes from ``first`` to ``end``; equal bytes, equal names.
    ``first`` ascends. Worked out in steps of 2^16 bytes, so that two tables of
    powers do."""
    out = np.zeros(len(first), np.uint64)
    longest = int((end - first).max(initial=0))
    step = len(_UP) - 1 - longest
    for begin in range(0, len(text), step):
        own = slice(*np.searchsorted(first, [begin, begin + step]))
        if own.start == own.stop:
            continue
        part = _BYTES[text[begin:begin + step + longest]] * _UP[:min(step + longest, len(text) - begin)]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(part, dtype=np.uint64)])
        out[own] = (sums[end[own] - begin] - sums[first[own] - begin]) * _DOWN[first[own] - begin]
    out ^= out >> np.uint64(32)
    return out * np.uint64(0xD6E8FEB86659FD93)


def _reach(at: np.ndarray, size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of all passages that hold the sampled positions."""
    return np.maximum(at - _PERIOD + 1, 0), np.minimum(at + length, size)


def _covered(size: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, end, -1)
    return np.cumsum(edges[:-1]) > 0


def _sampled(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled positions with their short and wide names."""
    at = (np.arange(0, len(text), _PERIOD)[:, None] + np.array(_COVER)).ravel()
    at = at[at + length - _PERIOD + 1 <= len(text)]
    first, end = _reach(at, len(text), length)
    place = ((at - first) + (end - at) * _PERIOD).astype(np.uint64)
    return at, _names(text, at, at + length - _PERIOD + 1), _names(text, first, end) + place * np.uint64(_MULTIPLIER)


def _single(text: np.ndarray, length: int, ask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All passages in reach of the sampled positions ``ask``, by their own names."""
    first, end = _reach(ask, len(text), length)
    at = np.flatnonzero(_covered(len(text), first, end - length + 1))
    names = _names(text, at, at + length)
    return at, names, names


def _positions(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint32).astype(np.int64)


def _compare(short: np.ndarray, wide: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort positions by name and add what their neighbours tell to ``state``. Also
    returns which position is the first of each short name.

    Positions that share both names are repeated. If a short name has several wide
    ones, the first position of each must ask for single passages; it speaks for
    the others."""
    order = np.lexsort((wide, short))
    short, wide = short[order], wide[order]
    new_short = np.append(True, short[1:] != short[:-1])[:len(order)]
    new_wide = new_short | np.append(True, wide[1:] != wide[:-1])[:len(order)]
    of_short, of_wide = np.cumsum(new_short) - 1, np.cumsum(new_wide) - 1
    several = (np.bincount(of_short, new_wide) > 1) | (np.bincount(of_short, state[order] & _ASK) > 0)
    repeated = np.bincount(of_wide) > 1
    out, first = state.copy(), np.zeros(len(order), bool)
    out[order] |= (_GONE * repeated[of_wide] | _ASK * (new_wide & several[of_short])).astype(np.uint8)
    first[order] = new_short
    return out, first


def _name_positions(length: int, buckets: int):
    """Names positions, compares them within a chunk of documents and deals them into
    buckets by name. A chunk sends one position of each short name to be compared
    with other chunks, however often the name occurs; the rest is dealt by document."""
    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []

        def deal() -> pd.DataFrame:
            single = held[0][2] is held[0][3]
            docs = np.repeat(np.array([h[0] for h in held], np.int64), [len(h[1]) for h in held])
            at, wide = (np.concatenate([h[i] for h in held]) for i in (1, 3))
            short = wide if single else np.concatenate([h[2] for h in held])
            held.clear()
            state, first = _compare(short, wide, np.zeros(len(at), np.uint8))
            state[~first] |= _DONE
            bucket = np.where(first, short & np.uint64(0xFFFFFFFF), docs.view(np.uint64)) % np.uint64(buckets)
            kept = np.flatnonzero(first | (state != _DONE))
            kept = kept[np.argsort(bucket[kept], kind="stable")]
            short, wide = np.where(first, short >> np.uint64(32), 0).astype(np.uint32), np.where(first, wide, 0)
            cuts = np.searchsorted(bucket[kept], np.arange(buckets + 1))
            rows = [(b, b"" if single else short[o].tobytes(), wide[o].tobytes(), docs[o].tobytes(),
                     at[o].tobytes(), state[o].tobytes())
                    for b in range(buckets) if len(o := kept[cuts[b]:cuts[b + 1]])]
            return pd.DataFrame(rows, columns=["bucket", "short", "wide", "docs", "at", "state"])

        size = 0
        for batch in batches:
            for doc, text, ask in zip(batch["doc"], batch["text"], batch["ask"]):
                raw = np.frombuffer(text.encode(), np.uint8)
                named = _sampled(raw, length) if ask is None else _single(raw, length, _positions(ask))
                held.append((doc, named[0].astype(np.uint32), *named[1:]))
                size += len(named[0])
                if size > _CHUNK:
                    yield deal()
                    size = 0
        if size:
            yield deal()
    return name


def _repeated(parts: int):
    """Compares the positions of a bucket. Passes on those that are repeated and those
    that ask for single passages, dealt into ``parts`` by document."""
    def repeated(bucket: pd.DataFrame) -> pd.DataFrame:
        short, wide, docs, at, state = (np.frombuffer(b"".join(bucket[c]), kind) for c, kind in (
            ("short", np.uint32), ("wide", np.uint64), ("docs", np.int64), ("at", np.uint32), ("state", np.uint8)))
        live = np.flatnonzero(state & _DONE == 0)
        state = state | np.uint8(0 if len(short) else _SINGLE)
        state[live] = _compare((short if len(short) else wide)[live], wide[live], state[live])[0]
        found = np.flatnonzero(state & (_GONE | _ASK))
        part = docs[found] % parts
        order = np.lexsort((at[found], docs[found], part))
        found, part = found[order], part[order]
        cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        rows = [(part[i], docs[o].tobytes(), at[o].tobytes(), state[o].tobytes())
                for i, j in zip(cuts, cuts[1:]) for o in [found[i:j]]]
        return pd.DataFrame(rows, columns=["part", "docs", "at", "state"])
    return repeated


def _unpack(part: pd.DataFrame) -> pd.DataFrame:
    """One row for each document of a part: its repeated samples, its repeated single
    passages and the samples that ask for single passages."""
    docs, at, state = (np.frombuffer(b"".join(part[c]), kind) for c, kind in (
        ("docs", np.int64), ("at", np.uint32), ("state", np.uint8)))
    order = np.argsort(docs, kind="stable")
    docs, at, state = docs[order], at[order], state[order]
    kinds = [state & (_GONE | _SINGLE) == _GONE, state & (_GONE | _SINGLE) == _GONE | _SINGLE, state & _ASK > 0]
    cuts = np.append(np.flatnonzero(np.append(True, docs[1:] != docs[:-1])[:len(docs)]), len(docs))
    rows = [(docs[i], *(at[i:j][kind[i:j]].tobytes() for kind in kinds)) for i, j in zip(cuts, cuts[1:])]
    return pd.DataFrame(rows, columns=["doc", "wide", "one", "ask"])


def _by_document(found: DataFrame, parts: int) -> DataFrame:
    return found.repartition(parts, "part").groupBy("part").applyInPandas(
        _unpack, "doc bigint, wide binary, one binary, ask binary")


def _pieces(positions: float, size: int) -> int:
    return int(positions // size) + 1


def _find(rows: DataFrame, length: int, positions: float, parts: int) -> DataFrame:
    """Repeated positions and those that ask for single passages. A task gets about two
    buckets and compares one after the other, so tasks differ less than buckets dealt singly."""
    buckets = _pieces(positions, _BUCKET)
    named = rows.mapInPandas(_name_positions(length, buckets),
                             "bucket bigint, short binary, wide binary, docs binary, at binary, state binary")
    return named.repartition(_pieces(positions, 2 * _BUCKET), "bucket").groupBy("bucket").applyInPandas(_repeated(parts), _PACKED)


def _key(id_col: str, text: Column) -> Column:
    return F.xxhash64(F.col(id_col), text)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           length: int = 200) -> DataFrame:
    """``docs`` with the columns ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``,
    the bytes left when each byte is removed that a repeated passage of ``length``
    bytes covers. All occurrences go, overlapping ones included.

    First the sampled positions are compared, then the single passages near the
    ends of repeated text. Positions travel in packed arrays, and buckets are as many
    as their number asks for. ``length`` must be above 140. A null text counts as
    empty; a text in two rows is repeated.
    """
    if length <= _PERIOD + 7:
        raise ValueError("length must be above 140")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(_key(id_col, text).alias("doc"), text.alias("text")).where(F.octet_length("text") >= length)
    total = rows.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    positions = total * len(_COVER) / _PERIOD
    parts = _pieces(positions, _PART)
    sampled = stored(_find(rows.withColumn("ask", F.lit(None).cast("binary")), length, positions, parts), "sampled-repeats")
    asking = stored(_by_document(sampled, parts).where(F.octet_length("ask") > 0).select("doc", "ask"), "asking-samples")
    asked = (asking.agg(F.sum(F.octet_length("ask"))).head()[0] or 0) / 4
    # The reaches of neighbouring samples overlap, so a sample adds about a quarter of its own.
    single = stored(_find(rows.join(asking, "doc"), length, asked * _PERIOD / 4, parts), "single-repeats")
    repeats = _by_document(sampled.union(single), parts)

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    def without(texts: pd.Series, wide: pd.Series, one: pd.Series) -> pd.DataFrame:
        out = []
        for value, samples, singles in zip(texts, wide, one):
            raw = np.frombuffer(value.encode(), np.uint8)
            if samples is None:
                out.append((len(raw), 0, 0, raw.tobytes()))
                continue
            first, end = _reach(_positions(samples), len(raw), length)
            at = _positions(singles)
            gone = _covered(len(raw), np.append(first, at), np.append(end, at + length))
            out.append((len(raw), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()), raw[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    new = ["n_bytes", "n_removed", "n_spans", "kept"]
    own = [c for c in docs.columns if c not in new]
    found = repeats.select(F.col("doc").alias("_of"), F.col("wide").alias("_wide"), F.col("one").alias("_one"))
    joined = docs.withColumn("_doc", _key(id_col, text)).join(found, F.col("_doc") == F.col("_of"), "left")
    return joined.select(*own, without(text, "_wide", "_one").alias("_r")).select(*own, *[f"_r.{c}" for c in new])


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it is repeated passages of 200 bytes, and the hash
    of the rest."""
    found = drop_repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
