"""Hierarchical packing of documents into training sequences of several lengths.

Each document goes to the shortest tier (512 to 4096 tokens by default) that
holds it.  A long window opens with a document of its own tier, and shorter
documents fill the gap behind it; only the last filler is cut.  Every window is
therefore exactly full and needs no padding.  Windows of one length are dealt to
step groups that hold equal tokens and nearly equal attention work.

Packing happens where the rows are read, so texts and ids are never shuffled.
What a partition cannot place, under one longest window, is gathered from up to
``gather`` partitions and packed again.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tekflow.llm.tables import Lists, map_lists, type_of
from tekflow.llm.tokens import encoder
from tekflow.session import materialize

TIERS = (512, 1024, 2048, 4096)
STEP_TOKENS = 65_536
BUFFER_TOKENS = 1_048_576
GATHER = 256


@dataclass
class Piece:
    """A run of one document's ids."""

    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids)

    def cut(self, n: int) -> tuple["Piece", "Piece"]:
        return (Piece(self.doc_id, self.start, self.ids[:n], self.doc_tokens),
                Piece(self.doc_id, self.start + n, self.ids[n:], self.doc_tokens))


@dataclass
class Packer:
    """Packs pieces into full windows; holds at most ``BUFFER_TOKENS`` ids and a document."""

    tiers: tuple[int, ...]
    step_tokens: int
    waiting: list[Piece] = field(default_factory=list)
    full: list[list[Piece]] = field(default_factory=list)
    tokens: int = 0

    def add(self, piece: Piece) -> bool:
        """Take a piece; true when enough is held to pack."""
        self.tokens += len(piece)
        longest = self.tiers[-1]
        while len(piece) >= longest:
            window, piece = piece.cut(longest)
            self.full.append([window])
        if len(piece):
            self.waiting.append(piece)
        return self.tokens >= BUFFER_TOKENS

    def pack(self) -> dict[int, list[list[Piece]]]:
        """Full windows by length; the pieces that fill none stay in ``waiting``."""
        windows: dict[int, list[list[Piece]]] = {t: [] for t in self.tiers}
        windows[self.tiers[-1]] = self.full
        # Shortest first, so that bisection finds the longest piece that fits a gap.
        pool = sorted(((len(p), n, p) for n, p in enumerate(self.waiting)), key=lambda x: x[:2])
        made, rest = len(pool), []
        for shorter, tier in reversed([*zip((0, *self.tiers), self.tiers)]):
            while pool and pool[-1][0] > shorter:
                first = pool.pop()[2]
                window, gap = [first], tier - len(first)
                while gap and pool:
                    at = bisect_right(pool, gap, key=lambda x: x[0])
                    piece = pool.pop(max(at - 1, 0))[2]
                    if len(piece) > gap:
                        piece, left = piece.cut(gap)
                        insort(pool, (len(left), made, left), key=lambda x: x[:2])
                        made += 1
                    window.append(piece)
                    gap -= len(piece)
                if gap:
                    rest += window
                else:
                    windows[tier].append(window)
        self.full, self.waiting, self.tokens = [], rest, sum(map(len, rest))
        return windows

    def finish(self) -> dict[int, list[list[Piece]]]:
        """Pack, then cut what is left into ever shorter full windows; only the last one may be short."""
        windows = self.pack()
        for tier in reversed(self.tiers):
            while self.tokens >= tier:
                window, gap = [], tier
                while gap:
                    piece = self.waiting.pop()
                    if len(piece) > gap:
                        piece, left = piece.cut(gap)
                        self.waiting.append(left)
                    window.append(piece)
                    gap -= len(piece)
                windows[tier].append(window)
                self.tokens -= tier
        if self.waiting:
            windows[self.tiers[-1]].append(self.waiting)
            self.waiting, self.tokens = [], 0
        return windows


def deal(windows: list[list[Piece]], per_step: int) -> list[list[list[Piece]]]:
    """Split a multiple of ``per_step`` windows of one length into full steps, with attention work spread evenly."""
    steps: list[list[list[Piece]]] = [[] for _ in range(len(windows) // per_step)]
    by_work = sorted(windows, key=lambda w: -sum(len(p) ** 2 for p in w))
    for n, window in enumerate(by_work):
        turn, at = divmod(n, len(steps))
        steps[at if turn % 2 == 0 else -1 - at].append(window)
    return steps


class Numbers:
    """Row builder that numbers sequences and steps from a base that no other task uses."""

    def __init__(self, base: int, packer: Packer, keep_ids: bool):
        self.sequence = self.step = base
        self.packer, self.keep_ids = packer, keep_ids
        self.held: dict[int, list[list[Piece]]] = {tier: [] for tier in packer.tiers}

    def rows(self, windows: dict[int, list[list[Piece]]], last: bool = False) -> Lists:
        """Rows of all full steps; other windows are held until theirs is full, or come as a short step at the ``last``."""
        out = []
        for tier, some in windows.items():
            per_step = max(1, self.packer.step_tokens // tier)
            some = self.held[tier] + some
            full = len(some) - len(some) % per_step
            self.held[tier] = [] if last else some[full:]
            for step in deal(some[:full], per_step) + ([some[full:]] if last and some[full:] else []):
                for window in step:
                    offset = 0
                    for p in window:
                        out.append(row(p, self.sequence, offset, tier, self.step, self.keep_ids))
                        offset += len(p)
                    self.sequence += 1
                self.step += 1
        return by_column(out)


COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step_id", "ids"]
TYPES = ", start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, window int, " \
        "step_id long, ids binary"


def row(p: Piece, sequence: int | None, offset: int | None, window: int | None, step: int | None, ids: bool) -> tuple:
    data = p.ids.astype("<u4").tobytes()
    return (p.doc_id, p.start, len(p), zlib.crc32(data), p.doc_tokens, sequence, offset, window, step,
            data if ids else None)


def by_column(rows: list[tuple]) -> Lists:
    return {name: [r[k] for r in rows] for k, name in enumerate(COLUMNS)}


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = STEP_TOKENS, gather: int = GATHER, keep_ids: bool = True) -> DataFrame:
    """Pack the ids of every document, each ended by ``end_id``, into windows of the lengths in ``tiers``.

    Returns one row per piece of a document: its first id's place in the
    document (``start``), ``length``, ``ids_crc32`` and ``ids`` (little-endian
    unsigned 32-bit; null without ``keep_ids``), the document's ``doc_tokens``, its
    window (``sequence_id``, gapless ``offset`` there, ``window`` length) and the
    training step (``step_id``).  The steps of a window length hold equally many windows, but for
    the last of each task.  At most one window per ``gather`` input
    partitions is not full.

    A null or empty text is a document of the end id alone.  Rows that repeat an
    id are packed as separate documents.  An empty table gives no rows.  Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    schema = type_of(docs, "doc_id") + TYPES

    def pack_partition(batches: Iterator[Lists]) -> Iterator[Lists]:
        part = TaskContext.get().partitionId()
        packer = Packer(tiers, step_tokens)
        numbers = Numbers(part << 32, packer, keep_ids)
        encode = encoder(tokenizer).encode
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"], end_id)):
                if packer.add(Piece(doc_id, 0, ids, len(ids))):
                    yield numbers.rows(packer.pack())
        yield numbers.rows(packer.pack(), last=True)
        # Left over: the partition stands in the sequence column until the second pass.
        yield by_column([row(p, part, None, None, None, True) for p in packer.waiting])
        encoder(tokenizer).forget()

    def pack_rest(key: tuple[pa.Scalar], rest: pa.Table) -> pa.Table:
        packer = Packer(tiers, step_tokens)
        for r in rest.sort_by([(c, "ascending") for c in ("sequence_id", "doc_id", "start", "ids_crc32")]).to_pylist():
            packer.add(Piece(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4"), r["doc_tokens"]))
        numbers = Numbers((1 << 62) + (key[0].as_py() << 32), packer, keep_ids)
        return pa.Table.from_pydict(numbers.rows(packer.finish(), last=True), schema=rest.schema)

    packed = materialize(map_lists(docs.select("doc_id", "text"), pack_partition, schema), "packing")
    rest = packed.where(F.col("offset").isNull())
    again = rest.groupBy(F.floor(F.col("sequence_id") / gather)).applyInArrow(pack_rest, schema)
    return packed.where(F.col("offset").isNotNull()).unionByName(again)
