"""Token ids of whole texts, computed in Python tasks."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_CHARS = 4_000_000
CACHE_WORDS = 1_000_000
# A control character sets words apart when many are encoded at once.
MARK = "\x01"
_ENCODERS: dict[str, "TextEncoder"] = {}


def encoder(path: str) -> "TextEncoder":
    """The encoder of a tokenizer file, loaded once per Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def pieces_of(text: str, limit: int) -> Iterator[str]:
    """Cut a text at spaces into pieces of at most ``limit`` characters, where it has spaces."""
    start = 0
    while len(text) - start > limit:
        cut = text.rfind(" ", start, start + limit)
        if cut <= start:
            cut = text.find(" ", start + limit)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut + 1
    yield text[start:]


class TextEncoder:
    """Encodes texts to the ids that the tokenizer gives for each whole text.

    A tokenizer that drops white space gives a word the same ids wherever it
    stands, so each word is encoded once and its ids are kept (up to
    ``CACHE_WORDS`` words).  Other tokenizers encode every text as a whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        mark = self._plain([MARK])[0]
        self.mark_id = mark[0] if len(mark) == 1 else None
        self.by_word = self.mark_id is not None and self._drops_white_space()
        # Where "end." is "end" and ".", a word needs no further entry for each mark behind it.
        self.splits_marks = self.by_word and all(
            self._plain([f"end{m} A{m} z{m}"])[0] == self._plain([f"end {m} A {m} z {m}"])[0] for m in ".,")
        self.forget()

    def _drops_white_space(self) -> bool:
        whole = self._plain(["One two\n\n three's  4 !? end"])[0]
        return whole == [i for w in ("One", "two", "three's", "4", "!?", "end") for i in self._plain([w])[0]]

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def forget(self) -> None:
        """Drop the ids kept for words, so that an idle worker holds little memory."""
        self.known: dict[str, int] = {"": 0}
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.first = np.zeros(1 << 14, dtype=np.int32)
        self.count = np.zeros(1 << 14, dtype=np.int32)
        self.used = 0

    def _learn(self, words: list[str]) -> None:
        """Encode new words: many at once, set apart by a character that none of them contains."""
        odd = [w for w in words if MARK in w]
        plain = [w for w in words if MARK not in w] if odd else words
        groups = [f" {MARK} ".join(plain[i : i + 1000]) for i in range(0, len(plain), 1000)]
        flat = [np.array(ids + [self.mark_id], dtype=np.uint32) for ids in self._plain(groups)]
        flat += [np.array(ids, dtype=np.uint32) for ids in self._plain(odd)]
        ids = np.concatenate(flat)
        n_plain = len(ids) - sum(len(x) for x in flat[len(groups) :])
        ends = np.flatnonzero(ids[:n_plain] == self.mark_id)
        starts = np.concatenate([[0], ends + 1])[: len(ends)]
        counts = ends - starts
        if odd:
            odd_counts = np.array([len(x) for x in flat[len(groups) :]])
            starts = np.concatenate([starts, n_plain + np.cumsum(odd_counts) - odd_counts])
            counts = np.concatenate([counts, odd_counts])
        at = len(self.known)
        while at + len(starts) > len(self.first):
            self.first, self.count = np.resize(self.first, 2 * len(self.first)), np.resize(self.count, 2 * len(self.count))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        self.first[at : at + len(starts)], self.count[at : at + len(starts)] = starts + self.used, counts
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        self.known.update(zip(plain + odd, range(at, at + len(starts))))

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_word:
            each = self._plain(pieces)
            return np.array([i for ids in each for i in ids], dtype=np.uint32), np.array([len(ids) for ids in each])
        lines = pc.replace_substring(pa.array(pieces, pa.large_string()), "\n", " ")
        if self.splits_marks:
            lines = pc.replace_substring_regex(lines, r"([a-zA-Z])([.,]) ", r"\1 \2 ")
        split = pc.split_pattern(lines, " ")
        coded = split.values.dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.known) > CACHE_WORDS:
            self.forget()
        if new := [w for w in words if w not in self.known]:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))[coded.indices.to_numpy()]
        counts = self.count[at]
        ends = np.cumsum(counts, dtype=np.int32)
        flat = self.ids[np.repeat(self.first[at] - (ends - counts), counts) + np.arange(ends[-1], dtype=np.int32)]
        last = split.offsets.to_numpy()[1:] - 1
        return flat, np.diff(ends[last], prepend=0)

    def encode(self, texts: Iterable[str | None], end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text (null: no ids), each followed by ``end_id``; in order, in bounded memory."""
        end = np.array([end_id], dtype=np.uint32)
        waiting: list[tuple[str, bool]] = []
        held: list[np.ndarray] = []

        def flush() -> Iterator[np.ndarray]:
            flat, counts = self._encode_pieces([p for p, _ in waiting])
            at = 0
            for (_, last), n in zip(waiting, counts):
                held.append(flat[at : at + n])
                at += n
                if last:
                    yield np.concatenate([*held, end])
                    held.clear()
            waiting.clear()

        size = 0
        for text in texts:
            parts = [*pieces_of(text or "", CHUNK_CHARS)] if self.by_word else [text or ""]
            for k, part in enumerate(parts):
                waiting.append((part, k == len(parts) - 1))
                size += len(part)
                if size >= CHUNK_CHARS:
                    yield from flush()
                    size = 0
        if waiting:
            yield from flush()
