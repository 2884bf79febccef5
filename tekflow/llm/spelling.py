"""Group spelling variants: words one letter apart, and the much more frequent word that each stands for.

The vocabulary is a finite-state acceptor.  Composed with a transducer that makes
one edit, and with the acceptor again, it accepts exactly the pairs of words that are one
edit apart.  Spark deals the vocabulary by initial states: all words that begin with the same letters go on from
the same state.  As an edit may also fall into those letters, words are dealt by their last
letters too; every pair shares one half or the other.  A part with too many words is
dealt again by more letters.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tekflow.llm.tables import Lists, map_lists
from tekflow.session import materialize

NOT_LETTERS = r"[^A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PART_WORDS = 10_000
ROWS_OUT = 50_000


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each ``word`` (a run of letters, only A-Z lower-cased) stands in all texts, as ``n``."""
    raw = docs.select(F.explode(F.split("text", NOT_LETTERS)).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    words = raw.select(F.translate("word", CAPITALS, CAPITALS.lower()).alias("word"), "n").where("word <> ''")
    return words.groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """The smallest automaton that accepts the given sorted words; its states are numbered, the last is the start."""

    def __init__(self, words: list[str]):
        self.ends: list[bool] = []
        self.arcs: list[dict[str, int]] = []
        known: dict[tuple, int] = {}
        path: list[tuple[bool, dict[str, int]]] = [(False, {})]  # The states of the last word, still open.
        last = ""

        def close(down_to: int) -> None:
            """Number the states behind the first letters; equal ones are one state."""
            while len(path) > down_to:
                ends, arcs = path.pop()
                state = known.setdefault((ends, *arcs.items()), len(known))
                if state == len(self.ends):
                    self.ends.append(ends)
                    self.arcs.append(arcs)
                if path:
                    path[-1][1][last[len(path) - 1]] = state

        for word in words:
            shared = next((n for n, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            close(shared + 1)
            path += [(False, {}) for _ in word[shared:]]
            path[-1] = (True, path[-1][1])
            last = word
        close(0)
        self.start = len(self.ends) - 1
        self.shared: dict[tuple[int, int], bool] = {}

    def meet(self, p: int, q: int) -> bool:
        """Whether some ending is accepted from both states."""
        open_pairs = [(p, q)]
        while open_pairs:
            a, b = pair = open_pairs[-1]
            if pair in self.shared:
                open_pairs.pop()
                continue
            following = [(state, self.arcs[b][c]) for c, state in self.arcs[a].items() if c in self.arcs[b]]
            unknown = [] if a == b else [f for f in following if f not in self.shared]
            if unknown:
                open_pairs += unknown
            else:
                self.shared[pair] = a == b or self.ends[a] and self.ends[b] or any(self.shared[f] for f in following)
        return self.shared[p, q]

    def endings(self, p: int, q: int) -> Iterator[str]:
        """The endings accepted from both states."""
        open_pairs = [(p, q, "")] if self.meet(p, q) else []
        while open_pairs:
            a, b, text = open_pairs.pop()
            if self.ends[a] and self.ends[b]:
                yield text
            open_pairs += [(state, self.arcs[b][c], text + c) for c, state in self.arcs[a].items()
                           if c in self.arcs[b] and self.meet(state, self.arcs[b][c])]

    def one_edit_pairs(self, places: int) -> Iterator[tuple[str, str]]:
        """Accepted pairs that part within the first ``places`` letters: the second has another letter there, or one more.

        An edit is only made where the words really part, so each pair comes once.
        """
        begun = [(self.start, "")]
        while begun:
            state, text = begun.pop()
            arcs = self.arcs[state]
            for c, to in arcs.items():
                for d, other in arcs.items():
                    if c < d:
                        for rest in self.endings(to, other):
                            yield text + c + rest, text + d + rest
                    if c != d and c in self.arcs[other]:
                        for rest in self.endings(to, self.arcs[other][c]):
                            yield text + c + rest, text + d + c + rest
                if self.ends[state] and self.ends[to]:
                    yield text, text + c
            if len(text) + 1 < places:
                begun += [(to, text + c) for c, to in arcs.items()]


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """All pairs of different words (column ``word``, no repeats) with exactly one letter inserted, deleted or replaced.

    Returns ``word`` and ``near``, each pair in both directions.
    """
    # A pair belongs to the length m of its shorter word, and parts at one of the places 0 to m.  What lies
    # before and behind a range of places is the same in both words of the pairs that part there.
    length = F.length("word")
    parts = words.select("word", F.explode(F.array(length, length - 1)).alias("m")).withColumns(
        {"from": F.lit(0), "to": F.col("m") + 1})
    key = ["m", "from", "to", "head", "tail"]
    found = None
    while True:
        middle = F.floor((F.col("from") + F.col("to")) / 2).cast("int")
        halves = F.array(F.struct("from", middle.alias("to")), F.struct(middle.alias("from"), "to"))
        behind = F.greatest(F.col("m") - F.col("to"), F.lit(0))
        parts = parts.withColumn("half", F.explode(halves)).select("word", "m", "half.*").where("from < to").withColumns(
            {"head": F.expr("left(word, `from`)"), "tail": F.when(behind > 0, F.expr("right(word, m - `to`)")).otherwise("")})
        sizes = parts.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
        parts = materialize(parts.join(sizes, key), "spelling")
        small = (F.col("n") <= part_words) | (F.col("to") - F.col("from") == 1)
        pairs = _pairs_of(parts.where(small).groupBy(*key).agg(F.collect_list("word").alias("words")))
        found = pairs if found is None else found.union(pairs)
        parts = parts.where(~small).select("word", "m", "from", "to")
        if parts.isEmpty():
            break
    found = materialize(found, "spelling")
    return found.union(found.select("near", "word"))


def _pairs_of(parts: DataFrame) -> DataFrame:
    def task(batches: Iterator[Lists]) -> Iterator[Lists]:
        out: Lists = {"word": [], "near": []}
        for batch in batches:
            for m, start, to, head, tail, words in zip(*(batch[c] for c in ("m", "from", "to", "head", "tail", "words"))):
                cut = len(tail)
                for one, other in Acceptor(sorted(w[start : len(w) - cut] for w in words)).one_edit_pairs(to - start):
                    if start + len(one) + cut == m:
                        out["word"].append(head + one + tail)
                        out["near"].append(head + other + tail)
                if len(out["word"]) >= ROWS_OUT:
                    yield out
                    out = {"word": [], "near": []}
        yield out

    return map_lists(parts, task, "word string, near string")


def spelling_variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of all texts with their near words, and the form that each is a variant of.

    Words have at least ``min_chars`` letters and occur ``min_count`` times or more.  A word's ``form`` is its most
    frequent near word (ties: the first in code-point order) if that occurs at least ``ratio`` times as
    often, else null; ``root`` follows the forms to the last.  Returns ``word``, ``form``, ``root``, ``n``
    (occurrences), ``n_near`` (near words) and ``form_n`` (of the form).

    Null and empty texts have no words, and an empty table gives no rows.  Repeated rows count as often as they are there.
    """
    words = word_counts(docs).where((F.length("word") >= min_chars) & (F.col("n") >= min_count))
    words = materialize(words, "spelling")
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= F.col("n") * ratio
    judged = words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"))
    judged = materialize(judged, "spelling")
    # Each round doubles the steps that a root is away; forms are ever more frequent, so no chain is long or closed.
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = materialize(roots, "spelling")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
