"""Quality filter by a learned decision list over text statistics.

Sequential covering learns the list from labelled documents.  A rule starts empty
and grows by the threshold that best separates bad from good documents among
those that no earlier rule covers; it is then cut back to the prefix that does
best on labelled rows held out from growing.  The rules become one ordered Spark
conditional expression that a person can read.  All counting is done by Spark
over all labelled rows; the driver sees one histogram per step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tekflow.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks",
              "n_different")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it many times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of five words that the text has twice or more.

    Windows are compared by 64-bit hashes.  Sorting hash and place as one integer
    brings equal windows together without a quadratic search.
    """

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
        return F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))

    def covered(places: Column) -> Column:
        n = F.size(places)
        gaps = F.zip_with(F.slice(places, F.lit(1), n - 1), F.slice(places, F.lit(2), n - 1),
                          lambda a, b: F.least(b - a, F.lit(WINDOW).cast("long")))
        return F.when(n == 0, F.lit(0).cast("long")).otherwise(
            F.aggregate(gaps, F.lit(WINDOW).cast("long"), lambda total, gap: total + gap))

    def repeats(found: Column) -> Column:
        def among(place_bits: Column) -> Column:
            place = lambda key: key.bitwiseAND(place_bits)
            keys = F.sort_array(F.transform(found, lambda h, i: h.bitwiseAND(F.bitwise_not(place_bits)).bitwiseOR(i.cast("long"))))
            same = lambda x, y: F.coalesce(F.get(found, place(x).cast("int")) == F.get(found, place(y).cast("int")), F.lit(False))
            twice = let(keys, lambda ks: F.filter(
                ks, lambda k, i: same(k, F.get(ks, i - 1)) | same(k, F.get(ks, i + 1))))
            return let(F.sort_array(F.transform(twice, place)), covered)

        # All bits that a window's place can use.
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(found)))) - 1
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(let(mask, among))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(windows(hashes), repeats))


def add_statistics(docs: DataFrame) -> DataFrame:
    """Add the columns of ``STATISTICS`` for each whole text; a null text counts as an empty one."""
    text = F.coalesce("text", F.lit(""))
    less = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, SPACE, "")) > 0)
    measured = F.struct(
        (F.length(text) - less(SPACE)).cast("long").alias("word_chars"),
        less(r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
        less(r"[A-Z]+").cast("long").alias("n_capitals"),
        less(r"[!?]+").cast("long").alias("n_marks"),
        let(lines, lambda ls: F.struct(F.size(ls).cast("long").alias("all"),
                                       (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("again"))).alias("lines"),
        let(F.array_remove(F.split(text, SPACE), ""), lambda ws: F.struct(
            F.size(ws).cast("long").alias("all"), F.size(F.array_distinct(ws)).cast("long").alias("different"),
            repeated_words(ws).alias("repeated"))).alias("words"))
    taken = {"n_words": "words.all", "n_different": "words.different", "n_repeat_words": "words.repeated",
             "n_lines": "lines.all", "n_dup_lines": "lines.again"}
    # One array lookup yields the struct, so that no statistic is computed twice.
    rows = docs.withColumn("_measured", let(measured, lambda m: m))
    return rows.withColumns({s: F.col(f"_measured.{taken.get(s, s)}") for s in STATISTICS}).drop("_measured")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def features() -> dict[str, Column]:
    """What the rules may compare with a threshold."""
    per = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    return {
        "words": F.col("n_words").cast("double"), "letters_a_word": per("word_chars", "n_words"),
        "symbols_a_word": per("n_symbols", "n_words"), "marks_a_word": per("n_marks", "n_words"),
        "capitals_a_letter": per("n_capitals", "word_chars"), "repeated_lines": per("n_dup_lines", "n_lines"),
        "repeated_words": per("n_repeat_words", "n_words"), "different_words": per("n_different", "n_words")}


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def column(self, known: dict[str, Column]) -> Column:
        return known[self.feature] > self.value if self.above else known[self.feature] <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:g}"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a document that all thresholds of one rule fit is bad."""

    rules: tuple[tuple[Threshold, ...], ...]

    def keeps(self, known: dict[str, Column]) -> Column:
        """The list as one conditional expression: false for bad documents."""
        decision = F.when(F.lit(False), F.lit(False))
        for rule in self.rules:
            fits = rule[0].column(known)
            for threshold in rule[1:]:
                fits = fits & threshold.column(known)
            decision = decision.when(fits, F.lit(False))
        return decision.otherwise(F.lit(True))

    def __str__(self) -> str:
        return "\n".join(["if " + " and ".join(map(str, r)) + ": bad" for r in self.rules] + ["otherwise: good"])


def learn(labelled: DataFrame, known: dict[str, Column], bad: Column, row_key: Sequence[str], cuts: int = 24,
          max_rules: int = 12, max_thresholds: int = 3, min_precision: float = 0.9, min_bad: int = 5) -> DecisionList:
    """Learn a decision list that finds the rows where ``bad`` holds; rows where it is null are left out.

    ``cuts`` thresholds are tried per feature, at quantiles of all labelled rows.
    A third of the rows, by a hash of ``row_key``, is held out to cut rules back.  A rule must
    cover at least ``min_bad`` bad held-out rows, ``min_precision`` of what it covers there.
    Without enough labels the list is empty and keeps every document.
    """
    names = list(known)
    rows = labelled.where(bad.isNotNull()).select(
        bad.alias("bad"), (F.pmod(F.xxhash64(*row_key), F.lit(3)) == 0).alias("held_out"), *[known[n].alias(n) for n in names])
    rows = materialize(rows, "quality_rules")
    shares = [k / (cuts + 1) for k in range(1, cuts + 1)]
    quantiles = rows.agg(*[F.percentile_approx(n, shares, 10_000).alias(n) for n in names]).first()
    edges = [sorted(set(quantiles[n] or [])) for n in names]
    # The place of each value among the cuts of its feature.
    places = F.array(*[sum([(F.col(n) > e).cast("int") for e in es], F.lit(0)) for n, es in zip(names, edges)])
    coded = materialize(rows.groupBy("bad", "held_out", places.alias("places")).agg(F.count("*").alias("n")), "quality_rules")

    def fits(rule: list[tuple[int, bool, int]]) -> Column:
        out = F.lit(True)
        for f, above, cut in rule:
            place = F.get("places", F.lit(f))
            out = out & (place > cut if above else place <= cut)
        return out

    def histogram(rest: DataFrame) -> dict[tuple[int, int, bool, bool], int]:
        each = rest.select("bad", "held_out", "n", F.posexplode("places").alias("feature", "place"))
        found = each.groupBy("feature", "place", "bad", "held_out").agg(F.sum("n").alias("n")).collect()
        return {(r["feature"], r["place"], r["bad"], r["held_out"]): r["n"] for r in found}

    rules: list[list[tuple[int, bool, int]]] = []
    rest = coded
    while len(rules) < max_rules:
        rule: list[tuple[int, bool, int]] = []
        trials: list[tuple[float, int, int, int]] = []
        while len(rule) < max_thresholds:
            seen = histogram(rest.where(fits(rule)))
            count = lambda f, is_bad, out, test: sum(n for (g, p, b, h), n in seen.items() if (g, b, h) == (f, is_bad, out) and test(p))
            p0, n0 = (count(0, is_bad, False, lambda p: True) for is_bad in (True, False))
            if not p0 or not n0:
                break
            best = (0.0, None)
            for f, es in enumerate(edges):
                for cut in range(len(es)):
                    for above in (False, True):
                        side = (lambda p: p > cut) if above else (lambda p: p <= cut)
                        p1, n1 = count(f, True, False, side), count(f, False, False, side)
                        if p1 and (gain := p1 * (log2(p1 / (p1 + n1)) - log2(p0 / (p0 + n0)))) > best[0]:
                            best = (gain, (f, above, cut, side))
            if best[1] is None:
                break
            f, above, cut, side = best[1]
            rule.append((f, above, cut))
            p1, n1 = count(f, True, True, side), count(f, False, True, side)
            trials.append(((p1 - n1) / max(p1 + n1, 1), -len(rule), p1, n1))
        if not trials:
            break
        _, length, p1, n1 = max(trials)
        if p1 < min_bad or p1 < min_precision * (p1 + n1):
            break
        rules.append(rule[:-length])
        rest = rest.where(~fits(rules[-1]))
    used = sorted({(f, cut) for r in rules for f, _, cut in r})
    if not used:
        return DecisionList(())
    # Each threshold goes midway between the values on its two sides, to leave both the same margin.
    above = [F.min(F.when(F.col(names[f]) > edges[f][cut], F.col(names[f]))) for f, cut in used]
    middle = {(f, cut): (edges[f][cut] + v) / 2 for (f, cut), v in zip(used, rows.agg(*above).first()) if v is not None}
    return DecisionList(tuple(
        tuple(Threshold(names[f], above, middle.get((f, cut), edges[f][cut])) for f, above, cut in r) for r in rules))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge each document by the base rules and by a list learned from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Adds ``STATISTICS``, ``base_failed`` and ``kept`` to the columns of ``docs``, one row
    for each given row.  A null text has no words and fails.  Labels without
    a quality or a document are left out, and an id with labels of both kinds counts for each.
    """
    measured = materialize(add_statistics(docs), "quality_rules").withColumn("base_failed", base_failed())
    known = features()
    marks = labels.where("quality IS NOT NULL").select("doc_id", "quality").distinct()
    # Documents that the base rules reject need no rule of the list.
    sample = measured.where(~F.col("base_failed")).select("doc_id", *STATISTICS).join(marks, "doc_id")
    decisions = learn(sample, known, F.col("quality") == 0, ["doc_id"])
    return measured.withColumn("kept", ~F.col("base_failed") & decisions.keeps(known))
