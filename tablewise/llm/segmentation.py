"""Sampling distinct segmentations of texts into SentencePiece pieces."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StructField, StructType

from tablewise.llm.common import read

_SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
# Line ends, and NUL, which pandas takes for the end of a string, stand alone.
_UNIT = re.compile(f"{_SPACE}+[^{_SPACE}\n\0]*|[^{_SPACE}\n\0]+|[\n\0]")
_BATCH_CHARS = 1_000_000
_SAMPLES = ArrayType(StructType([StructField("pieces", ArrayType(IntegerType())), StructField("log_probability", DoubleType()),
                                 StructField("inclusion", DoubleType())]))
_VERIFIED = ArrayType(StructType([*_SAMPLES.elementType.fields, StructField("restored", BooleanType())]))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(seed: np.ndarray, counter: np.ndarray) -> np.ndarray:
    """Numbers above 0 and below 1 that depend only on seed and counter."""
    return ((_mix(seed + _BASE * counter.astype(np.uint64)) >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53


class PieceModel:
    """The pieces of a SentencePiece model file with log weights.

    A byte-pair model scores a piece by minus its rank. As frequencies fall
    about as one over the rank, the weight is minus ``sharpness`` times the
    logarithm of the rank. Characters that are no piece are spelled in bytes.
    """

    def __init__(self, model: bytes, sharpness: float = 1.0):
        from sentencepiece import SentencePieceProcessor

        self.processor = p = SentencePieceProcessor(model_proto=model)
        self.bytes = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        found: dict[int, list[tuple[int, int, float]]] = {}
        self.begun: dict[int, np.ndarray] = {}  # by length, a bit for each beginning of a longer piece
        self.single: dict[str, int] = {}
        self.spelling = np.array([bytes([self.bytes.index(i)]) if p.is_byte(i) else b"" if p.is_control(i) else
                                  p.decode([i]).encode() if p.is_unknown(i) else p.id_to_piece(i).replace(_SPACE, " ").encode()
                                  for i in range(p.get_piece_size())], object)
        for i in range(p.get_piece_size()):
            piece = p.id_to_piece(i)
            if p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i) or _SPACE in piece.lstrip(_SPACE):
                continue
            weight = -sharpness * np.log(2.0 + max(0.0, -p.get_score(i))) if p.get_score(i) > -1e8 else -sharpness * 20
            hashes = self._hashes(piece)
            found.setdefault(len(piece), []).append((hashes[-1], i, weight))
            for length, h in enumerate(hashes[:-1], 1):
                self.begun.setdefault(length, np.zeros(1 << 18, bool))[h >> 46] = True
            if len(piece) == 1:
                self.single[piece] = i
        self.tables = {}
        for n, rows in found.items():
            rows.sort()
            size = 1 << (2 * len(rows)).bit_length() + 2
            table = np.full(size, -1, np.int32)  # most lookups miss, and end here
            keys = np.array([r[0] for r in rows], np.uint64)
            table[(keys >> np.uint64(64 - size.bit_length() + 1)).astype(np.int64)] = 0
            self.tables[n] = (keys, np.array([r[1] for r in rows], np.int32), np.array([r[2] for r in rows]), table,
                              np.uint64(64 - size.bit_length() + 1))

    def decode(self, ids: np.ndarray) -> str:
        """The text that the pieces spell, without the space put before it."""
        text = b"".join(self.spelling[ids].tolist())
        return text[text[:1] == b" ":].decode(errors="replace")

    @staticmethod
    def _hashes(piece: str) -> list[int]:
        """Rolling hashes of all beginnings, the piece itself last."""
        out = [0]
        for value in _mix(np.array([ord(c) for c in piece], np.uint64) + _BASE).tolist():
            out.append((out[-1] * 0x100000001B3 + value) % 2 ** 64)
        return out[1:]


class Lattice:
    """All segmentations of many units at once. A node is a character position;
    its edges are the pieces that begin there, with the chance of each if
    segmentations are drawn in proportion to the product of their weights."""

    def __init__(self, model: PieceModel, units: list[str]):
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        self.start = np.cumsum(lengths) - lengths
        text = "".join(units)
        n = len(text)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        end = np.repeat(self.start + lengths, lengths)
        left = end - np.arange(n)
        own = _mix(points + _BASE)
        rolling, at = own, np.arange(n)
        begin, size, piece, weight = [], [], [], []
        for length in range(1, max(model.tables, default=0) + 1):
            if length > 1:
                keep = (left[at] >= length) & model.begun[length - 1][(rolling >> np.uint64(46)).astype(np.int64)]
                at, rolling = at[keep], rolling[keep]
                if not len(at):
                    break
                rolling = rolling * np.uint64(0x100000001B3) + own[at + length - 1]
            if length in model.tables:
                keys, ids, weights, table, shift = model.tables[length]
                maybe = np.flatnonzero(table[(rolling >> shift).astype(np.int64)] == 0)
                slot = np.minimum(np.searchsorted(keys, rolling[maybe]), len(keys) - 1)
                hit = keys[slot] == rolling[maybe]
                slot, where = slot[hit], at[maybe[hit]]
                begin.append(where)
                size.append(np.full(len(where), length))
                piece.append(ids[slot])
                weight.append(weights[slot])
        covered = np.zeros(n, bool)
        for where, length in zip(begin, size):
            if len(length) and length[0] == 1:
                covered[where] = True
        begin.append(np.flatnonzero(~covered))  # edge -1: the character in bytes
        size.append(np.ones(len(begin[-1]), np.int64))
        piece.append(np.full(len(begin[-1]), -1))
        weight.append(np.full(len(begin[-1]), -12.0))
        # the edges of a node stand together, in the order found; a node has one at most of each length
        many = np.bincount(np.concatenate(begin), minlength=n)
        first = np.concatenate([[0], np.cumsum(many)])
        free = first[:-1].copy()
        self.begin = np.repeat(np.arange(n, dtype=np.int32), many)
        self.size, self.piece = np.empty((2, first[-1]), np.int32)
        self.log_chance = np.empty(first[-1])
        for where, length, number, value in zip(begin, size, piece, weight):
            slot = free[where]
            self.size[slot], self.piece[slot], self.log_chance[slot] = length, number, value
            free[where] += 1
        # from the ends of the units backwards: the mass of all ways to finish
        mass = np.zeros(n + 1)
        nodes = np.argsort(left.astype(np.uint16) if n and left.max() < 65536 else left, kind="stable")
        levels = np.flatnonzero(np.diff(left[nodes], prepend=-1))
        for low, high in zip(levels, np.append(levels[1:], n)):
            node = nodes[low:high]
            here = many[node]
            at = np.cumsum(here) - here
            edges = np.arange(here.sum()) + np.repeat(first[node] - at, here)
            value = self.log_chance[edges]
            if left[node[0]] > 1:
                length = self.size[edges]
                value += np.where(length == left[node[0]], 0.0, mass[np.repeat(node, here) + length])
            top = np.maximum.reduceat(value, at)
            whole = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, here)), at))
            mass[node] = whole
            self.log_chance[edges] = value - np.repeat(whole, here)
        self.first, self.left = first.astype(np.int32), np.append(left, 0).astype(np.int32)
        self.below = np.concatenate([[0.0], np.cumsum(np.exp(self.log_chance))])
        self.char = text


def _walk(lattice: Lattice, node: np.ndarray, seed: np.ndarray, counter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Draw pieces from each node to the end of its unit, for all side by side.
    Returns the numbers of the nodes, ascending, and the edges taken."""
    open_, taken, steps = np.arange(len(node)), [], np.zeros(len(node), np.int64)
    at = node
    while len(open_):
        low, high = lattice.first[at], lattice.first[at + 1]
        u = _uniform(seed[open_], counter[open_] + len(taken))
        edge, aim = low, lattice.below[low] + u  # the chances of a node add up to one
        more = np.flatnonzero(high - low > 1)
        while len(more):  # few pieces begin at a place: going through them beats a search over all edges
            more = more[lattice.below[edge[more] + 1] <= aim[more]]
            edge[more] += 1
            more = more[edge[more] + 1 < high[more]]
        taken.append((open_, edge))
        steps[open_] += 1
        length = lattice.size[edge]
        going = lattice.left[at] > length
        open_, at = open_[going], (at + length)[going]
    place = np.cumsum(steps) - steps
    edges = np.zeros(steps.sum(), np.int64)
    for step, (of, edge) in enumerate(taken):
        edges[place[of] + step] = edge
    return np.repeat(np.arange(len(steps)), steps), edges


def _below(mass: np.ndarray, top, u: np.ndarray) -> np.ndarray:
    """Gumbel numbers at the location ``mass``, given that none exceeds ``top``."""
    with np.errstate(divide="ignore", over="ignore"):
        return np.where(mass > -np.inf, mass - np.logaddexp(mass - top, np.log(-np.log(u))), -np.inf)


class _Search:
    """The search for one text: its samples so far, and the best open nodes. A
    node stands for all segmentations that follow a sample up to a decision and
    then take none of the edges already tried."""

    def __init__(self, units: slice, seed: int):
        self.units, self.seed = units, np.uint64(seed)
        self.paths: list[tuple[np.ndarray, np.ndarray]] = []
        self.scores: list[float] = []
        self.open: list[tuple[float, int, int, frozenset[int]]] = []


def _open(lattice: Lattice, jobs: list[tuple], cuts: np.ndarray, units: np.ndarray, edges: np.ndarray, keep: int) -> None:
    """Add a sample to each search, and open its ``keep`` + 1 best nodes that branch
    off where the decisions are fresh. A job is (search, bound, units and edges of
    the decisions before); ``cuts`` divides the fresh ones among the jobs."""
    sizes = np.diff(cuts)
    searches, tops, owners, old = zip(*jobs)
    before = np.array([lattice.log_chance[taken].sum() for taken in old])
    chance, begin = lattice.log_chance[edges], lattice.begin[edges]
    running = np.concatenate([[0.0], np.cumsum(chance)])
    total = running[1:] - np.repeat(running[cuts[:-1]] - before, sizes)
    with np.errstate(divide="ignore"):
        mass = total - chance + np.log(-np.expm1(np.minimum(chance, 0.0)))
    mass[lattice.first[begin + 1] - lattice.first[begin] == 1] = -np.inf
    place = np.arange(len(edges)) - np.repeat(cuts[:-1] - np.array([len(taken) for taken in old]), sizes)
    seeds = np.array([s.seed ^ np.uint64((len(s.paths) + 1) << 56) for s in searches])
    value = _below(mass, np.repeat(tops, sizes), _uniform(np.repeat(seeds, sizes), place + 1))
    for s, of, taken, low, high, start in zip(searches, owners, old, cuts[:-1].tolist(), cuts[1:].tolist(), before.tolist()):
        some = value[low:high]
        s.paths.append((np.concatenate([of, units[low:high]]), np.concatenate([taken, edges[low:high]])))
        s.scores.append(float(total[high - 1]) if high > low else start)
        best = np.argpartition(-some, keep)[:keep + 1] if len(some) > keep + 1 else np.arange(len(some))
        s.open += [(float(some[i]), len(s.paths) - 1, int(i) + len(taken), frozenset([int(edges[low + i])]))
                   for i in best if some[i] > -np.inf]


def _branch(lattice: Lattice, s: _Search) -> tuple[float, np.ndarray, np.ndarray, int]:
    """Take the best open node and one of its untried edges, and leave the others
    open. Returns its value, the decisions up to that edge, and the edge's unit."""
    node = max(s.open)
    s.open.remove(node)
    value, path, at, tried = node
    of, edges = s.paths[path]
    begin = lattice.begin[edges[at]]
    rest = [e for e in range(lattice.first[begin], lattice.first[begin + 1]) if e not in tried]
    chance = np.exp(lattice.log_chance[rest])
    u = _uniform(np.full(2, s.seed ^ np.uint64(0xFF << 48)), np.array([2, 3]) * 1000 + len(s.paths))
    pick = min(int(np.searchsorted(np.cumsum(chance), u[0] * chance.sum(), "right")), len(rest) - 1)
    if len(rest) > 1:
        mass = lattice.log_chance[edges[:at]].sum() + np.log(np.delete(chance, pick).sum())
        s.open.append((float(_below(np.array([mass]), value, u[1:])[0]), path, at, tried | {rest[pick]}))
    return value, of[:at + 1], np.append(edges[:at], rest[pick]), int(of[at])


def sample_segmentations(model: PieceModel, texts: list[str], seeds: list[int], k: int) -> list[list[tuple]]:
    """For each text up to ``k`` different segmentations, drawn without
    replacement: ``(pieces, log probability, inclusion)``.

    Every segmentation has its log probability plus Gumbel noise, and the k
    largest sums are the sample. A best-first search finds them: the largest sum
    below a node is itself a Gumbel number at the log of the node's mass, so it
    can be drawn before the node is opened, and is exact as a bound. Spaces stand
    only at the beginning of a piece, so units of a run of spaces and the word
    after it are segmented side by side.
    ``inclusion`` is the chance that the segmentation is in the sample, given the
    largest sum left out.
    """
    split = [_UNIT.findall(_SPACE + t.replace(" ", _SPACE)) if t else [] for t in texts]
    ends = np.cumsum([len(x) for x in split])
    codes, units = pd.factorize(np.array([u for x in split for u in x], object))
    lattice = Lattice(model, list(units))
    start = lattice.start[codes] if len(codes) else np.zeros(0, np.int64)
    searches = [_Search(slice(int(e) - len(x), int(e)), seed) for x, e, seed in zip(split, ends, seeds)]
    for sample in range(k):
        jobs, nodes, numbers, owners = [], [], [], []
        for s in searches:
            if sample and not s.open:
                continue
            if sample:
                top, of, edges, unit = _branch(lattice, s)
                to = lattice.begin[edges[-1]] + lattice.size[edges[-1]]
                going = lattice.left[lattice.begin[edges[-1]]] > lattice.size[edges[-1]]
                number = np.arange(unit + (not going), s.units.stop)
                node = start[number]
                if going:
                    node[0] = to
            else:
                top = float(-np.log(-np.log(_uniform(np.array([s.seed]), np.array([0]))))[0])
                of, edges = np.zeros(0, np.int64), np.zeros(0, np.int64)
                number = np.arange(s.units.start, s.units.stop)
                node = start[number]
            jobs.append((s, top, of, edges))
            nodes.append(node)
            numbers.append(number)
            owners.append(np.full(len(node), _mix(np.array([s.seed + np.uint64(sample)]))[0]))
        if not jobs:
            break
        number = np.concatenate(numbers)
        first = np.concatenate([n - job[0].units.start for n, job in zip(numbers, jobs)])
        of, edges = _walk(lattice, np.concatenate(nodes), np.concatenate(owners), first << 24)
        cuts = np.searchsorted(of, np.cumsum([0, *map(len, nodes)]))
        _open(lattice, jobs, cuts, number[of], edges, k)
    out = []
    for s in searches:
        bar = max(s.open)[0] if s.open else -np.inf
        out.append([(_pieces(model, lattice, edges), score, float(-np.expm1(-np.exp(min(score - bar, 700.0)))))
                    for (_, edges), score in zip(s.paths, s.scores)])
    return out


def _pieces(model: PieceModel, lattice: Lattice, edges: np.ndarray) -> np.ndarray:
    ids = lattice.piece[edges]
    spelled = np.flatnonzero(ids < 0)
    if len(spelled):
        letters = [lattice.char[i].encode() for i in lattice.begin[edges[spelled]]]
        repeats = np.ones(len(ids), np.int64)
        repeats[spelled] = [len(x) for x in letters]
        ids = np.repeat(ids, repeats)
        ids[ids < 0] = [model.bytes[b] for x in letters for b in x]
    return ids


def segment(docs: DataFrame, model: bytes, k: int = 2, id_col: str = "doc_id", text_col: str = "text",
            seed: int = 0, verify: bool = False) -> DataFrame:
    """``docs`` with the column ``samples``: up to ``k`` different segmentations of
    the whole text, each with its piece ids, log probability and chance of
    inclusion. Decoding the pieces gives the text back, with a space for each
    character U+2581, which the pieces use for spaces.

    Samples depend only on ``seed``, the id and the text, not on how rows are dealt
    to tasks. A null or empty text has one segmentation without pieces. With
    ``verify`` the pieces are decoded at once, while they are in memory, and
    ``restored`` tells whether they equal the text; a null text counts as empty.
    """
    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(model)
        for batch in batches:
            names = batch.schema.names
            keys, texts = batch.column(names.index(id_col)), batch.column(names.index(text_col))
            begin, chars = 0, 0
            for i in range(len(batch)):
                chars += len(texts[i].as_py() or "")
                if chars >= _BATCH_CHARS or i + 1 == len(batch):
                    part = slice(begin, i + 1)
                    seeds = [xxhash.xxh64_intdigest(str(key), seed) for key in keys[part].to_pylist()]
                    plain = [t or "" for t in texts[part].to_pylist()]
                    found = sample_segmentations(pieces, plain, seeds, k)
                    if verify:
                        found = [[(*s, pieces.decode(s[0]) == t) for s in x] for t, x in zip(plain, found)]
                    yield pa.RecordBatch.from_arrays([*batch.slice(begin, i + 1 - begin).columns, _arrow(found)], [*names, "samples"])
                    begin, chars = i + 1, 0

    kept = docs.drop("samples")
    return kept.mapInArrow(samples, StructType([*kept.schema.fields, StructField("samples", _VERIFIED if verify else _SAMPLES)]))


def _arrow(found: list[list[tuple]]) -> pa.Array:
    flat = [sample for samples in found for sample in samples]
    offsets = lambda sizes: np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    pieces = pa.ListArray.from_arrays(offsets([len(x[0]) for x in flat]), np.concatenate([x[0] for x in flat]).astype(np.int32))
    columns = [pieces, pa.array([x[1] for x in flat], pa.float64()), pa.array([x[2] for x in flat], pa.float64())]
    if flat and len(flat[0]) > 3:
        columns.append(pa.array([x[3] for x in flat], pa.bool_()))
    each = pa.StructArray.from_arrays(columns, ["pieces", "log_probability", "inclusion", "restored"][:len(columns)])
    return pa.ListArray.from_arrays(offsets([len(x) for x in found]), each)


def _spelled(processor, ids: np.ndarray) -> str:
    return processor.decode(ids.tolist())


def decode(pieces: DataFrame, model: bytes, column: str = "pieces") -> DataFrame:
    """``pieces`` with the column ``decoded``: the text that the piece ids spell."""
    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        return pd.Series([None if x is None else _spelled(processor, x) for x in ids], dtype=object)

    return pieces.withColumn("decoded", text(F.col(column)))


def model_file(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """A SentencePiece model, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document, one row each, decoded again to
    tell whether they give the text back."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return segment(docs, model_file(), verify=True).select("doc_id", F.posexplode("samples").alias("sample", "s")).select(
        "doc_id", "sample", "s.*")
