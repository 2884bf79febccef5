"""Secret scan through a trigram index.

From each rule's regular expression follows a Boolean query over the trigrams
that every match must contain.  Each batch of texts is an index segment: the
places of the queried trigrams give posting lists, the queries intersect and
unite them, and only the documents that remain are searched with the regular
expression.  A rule without mandatory trigrams searches every document.  The
index holds ASCII letters in lower case, so it serves rules of either case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as node
from re import _parser as parser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tekflow.llm.tables import Lists, map_lists, type_of

SEGMENT_BYTES = 4_000_000
MAX_STRINGS = 64
# A trigram, ("and", parts), ("or", parts), or None where every text may match.
Query = bytes | tuple | None


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    @property
    def flags(self) -> int:
        return re.ASCII | (re.IGNORECASE if self.any_case else 0)


# A private key runs to its END line.  Where that is missing, it ends with its last key line: after known header
# lines come runs of base64 that are long, hold more than letters or end their line, up to the next blank line.
KEY_NAME = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
KEY_TO_END = r"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END " + KEY_NAME
KEY_HEADERS = r"(?:(?:\s|\\[nrt])*+(?:Version|Comment|Hash|Charset|MessageID|Proc-Type|DEK-Info): [^\r\n\\]*+)*+(?:\s|\\[nrt])*+"
KEY_RUNS = (r"""(?:(?:[\x20\t>"',]|\\[nrt]|\r?\n(?![\x20\t]*\r?\n))*+"""
            r"""(?=[A-Za-z]*+(?:[0-9+/=]|\\[nr]|["']|\s*?(?:\n|\Z))|[A-Za-z]{20})[A-Za-z0-9+/=]++)++""")

BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32))
TOKEN_RULES = (
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    # It starts where no token does already, so that a long run of these characters is read once.
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private_key", f"-----BEGIN {KEY_NAME}(?:{KEY_TO_END}|{KEY_HEADERS}{KEY_RUNS})?"))


def both(kind: str, parts: list[Query]) -> Query:
    """Join queries by "and" or "or", leaving out what doesn't narrow the search."""
    if kind == "or" and None in parts:
        return None
    parts = [*dict.fromkeys(p for p in parts if p is not None)]
    return (kind, tuple(parts)) if len(parts) > 1 else parts[0] if parts else None


def query_of_strings(strings: set[str]) -> Query:
    """The trigrams of at least one of the strings."""
    folded = sorted({s.encode().lower() for s in strings})
    return both("or", [both("and", [s[i : i + 3] for i in range(len(s) - 2)]) for s in folded])


def analyse(items: list) -> tuple[set[str] | None, Query]:
    """All strings that a parsed pattern can match, if they are few, and the query that its matches fit."""
    strings, parts, exact = {""}, [], True
    for kind, value in items:
        found, query = None, None
        if kind is node.LITERAL:
            found = {chr(value)}
        elif kind is node.AT:
            found = {""}
        elif kind is node.IN and all(k is node.LITERAL for k, _ in value):
            found = {chr(v) for _, v in value}
        elif kind is node.SUBPATTERN:
            found, query = analyse(value[3])
        elif kind is node.BRANCH:
            each = [analyse(branch) for branch in value[1]]
            if all(f is not None for f, _ in each):
                found = set().union(*[f for f, _ in each])
            query = both("or", [q for _, q in each])
        elif kind in (node.MAX_REPEAT, node.MIN_REPEAT, node.POSSESSIVE_REPEAT):
            least, most, inner = value
            some, query = analyse(inner)
            if some is not None and most == 1:
                found = some if least else some | {""}
            query = query if least else None
        if found is not None and len(found) * len(strings) <= MAX_STRINGS:
            strings = {a + b for a, b in product(strings, found)}
            continue
        exact = False
        parts += [query_of_strings(strings), query]
        strings = {""}
    parts.append(query_of_strings(strings))
    return (strings if exact else None), both("and", parts)


def trigram_query(pattern: str, flags: int = 0) -> Query:
    """What every match of a pattern must contain, as a Boolean query over lower-case trigrams."""
    return analyse([*parser.parse(pattern, flags)])[1]


def trigrams(query: Query) -> set[bytes]:
    if isinstance(query, tuple):
        return set().union(*map(trigrams, query[1]))
    return {query} if query else set()


class Segment:
    """Posting lists, as one bit per text, of the given trigrams in a run of texts."""

    def __init__(self, texts: list[bytes], wanted: list[bytes]):
        self.size = len(texts)
        self.postings = {t: np.zeros(len(texts), dtype=bool) for t in wanted}
        codes = {int.from_bytes(t, "big"): t for t in wanted}
        known = np.zeros(1 << 24, dtype=bool)
        known[[*codes]] = True
        data = np.frombuffer(b"".join(texts).lower(), dtype=np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        for at in range(0, len(data), SEGMENT_BYTES):
            part = data[at : at + SEGMENT_BYTES + 2].astype(np.int32)
            code = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
            places = np.flatnonzero(known[code])
            rows = np.searchsorted(ends, places + at, side="right")
            inside = places + at + 3 <= ends[rows]
            found, rows = code[places][inside], rows[inside]
            for c in np.unique(found):
                self.postings[codes[int(c)]][rows[found == c]] = True

    def search(self, query: Query) -> np.ndarray:
        if query is None:
            return np.ones(self.size, dtype=bool)
        if isinstance(query, bytes):
            return self.postings[query]
        join = np.logical_and if query[0] == "and" else np.logical_or
        return join.reduce([self.search(q) for q in query[1]])


def segments(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about ``SEGMENT_BYTES``; a longer text stands alone."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > SEGMENT_BYTES:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


class Scanner:
    """Finds the secrets of many texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(r, re.compile(r.pattern, r.flags), trigram_query(r.pattern, r.flags)) for r in rules]
        self.wanted = sorted(set().union(*[trigrams(q) for _, _, q in self.rules]))

    def scan(self, texts: list[str | None]) -> Iterator[list[tuple[int, int, str]]]:
        """For each text its spans as (start, end, kind), by start and then in the order of the rules."""
        for run in segments([t or "" for t in texts]):
            segment = Segment([t.encode() for t in run], self.wanted)
            found: list[list[tuple[int, int, int]]] = [[] for _ in run]
            for n, (rule, pattern, query) in enumerate(self.rules):
                for row in np.flatnonzero(segment.search(query)):
                    for match in pattern.finditer(run[row]):
                        if match.end(rule.group) - match.start(rule.group) >= rule.least:
                            found[row].append((match.start(), n, match.end()))
            for spans in found:
                yield [(start, end, self.rules[n][0].kind) for start, n, end in sorted(spans)]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + TOKEN_RULES) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``), to each row's ``doc_id``.

    Places count code points; the end is exclusive.  Matches of one rule don't overlap,
    those of different rules may.  A null or empty text has none.  Each repeated row comes back; an empty table gives no rows.
    """

    def task(batches: Iterator[Lists]) -> Iterator[Lists]:
        scanner = Scanner(rules)
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "secrets": [
                [{"kind": k, "start": s, "end": e} for s, e, k in spans] for spans in scanner.scan(batch["text"])]}

    schema = type_of(docs, "doc_id") + ", secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return map_lists(docs.select("doc_id", "text"), task, schema)


def hide_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + TOKEN_RULES, mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in the place of each secret, overlapping ones together; ``n_chars``, where there is one, follows.

    Every document stays, with its other columns as they are; a null text stays null.
    """

    def clean(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
        if not spans:
            return text
        out, at = [], 0
        for start, end, _ in spans:
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]])

    def task(batches: Iterator[Lists]) -> Iterator[Lists]:
        scanner = Scanner(rules)
        for batch in batches:
            batch["text"] = [clean(t, spans) for t, spans in zip(batch["text"], scanner.scan(batch["text"]))]
            yield batch

    out = map_lists(docs, task, ", ".join(type_of(docs, c) for c in docs.columns))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out
