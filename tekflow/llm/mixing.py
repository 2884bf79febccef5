"""Mix sources to target weights by apportioning equal blocks of words.

The mix is made of blocks of ``block_words`` words.  Sainte-Laguë's method gives
sources whole numbers of blocks: each next block goes to the source with the
highest quotient of its target and 1, 3, 5, ... for the blocks that it has.  The
same method then splits a source's blocks among its shards.  Within a shard,
documents lie end to end in a seeded order, and the quota takes blocks from the
front, starting again at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tekflow.llm.tables import keep_columns
from tekflow.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_WORDS = 4_000_000
ADDED = ["size", "source_size", "target", "taken"]


def word_count(text: Column) -> Column:
    return F.coalesce(F.size(F.array_remove(F.split(text, SPACE), "")).cast("long"), F.lit(0).cast("long"))


def apportion(claims: DataFrame, group: list[str], claim: str, seats: str, order: list[str]) -> DataFrame:
    """Add ``quota``: ``seats`` whole seats per group, shared among its rows by highest quotients (Sainte-Laguë).

    Most seats are certain and are only counted; the quotients of the others, at most
    about two for each row, are ranked.  Ties go by ``order``; group and order are never null and tell rows apart.
    """
    whole = Window.partitionBy(*group)
    share = claims.withColumns({"_all": F.sum(claim).over(whole), "_rows": F.count("*").over(whole)})
    # With n rows, divisor all / (seats - n / 2) gives no more than the seats, and all / (seats + n / 2) no fewer.
    seats_at = lambda shift: F.coalesce(F.floor(F.try_divide(
        F.col(claim) * F.greatest(F.col(seats) + shift, F.lit(0.0)), F.col("_all").cast("double")) + 0.5), F.lit(0))
    share = share.withColumns({"_sure": F.greatest(seats_at(-F.col("_rows") / 2 - 0.001), F.lit(0)),
                               "_most": seats_at(F.col("_rows") / 2 + 0.001)})
    share = share.withColumn("_open", F.col(seats) - F.sum("_sure").over(whole))
    more = share.where("_most > _sure").withColumn("_seat", F.explode(F.sequence("_sure", F.col("_most") - 1)))
    by_quotient = Window.partitionBy(*group).orderBy((F.col(claim) / (2 * F.col("_seat") + 1)).desc(), *order)
    won = more.withColumn("_rank", F.row_number().over(by_quotient)).where("_rank <= _open")
    won = won.groupBy(*group, *order).agg(F.count("*").alias("_won"))
    quota = F.col("_sure") + F.coalesce("_won", F.lit(0))
    return share.join(won, [*group, *order], "left").select(*claims.columns, quota.alias("quota"))


def targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: the words of all sources shared by ``weight``, none above ``max_repeats`` times its ``source_size``.

    What capped sources can't take is shared again among the others by weight.  Sources reach
    their cap in the order of cap over weight, so one pass in that order finds the level.
    """
    cap = F.col("source_size") * max_repeats
    order = Window.orderBy(F.try_divide(cap.cast("double"), F.col("weight")), "place")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    level = F.try_divide(left.cast("double"), F.sum("weight").over(after))
    # The level of the first source that stays below its cap holds for it and all after it.
    shared = sources.withColumn("_level", level).withColumn("_below", F.col("_level") * F.col("weight") <= cap)
    turn = F.struct(F.try_divide(cap.cast("double"), F.col("weight")), "place", "_level")
    found = F.min(F.when(F.col("_below"), turn)).over(everything)
    shared = shared.withColumn("_level", found["_level"])
    target = F.coalesce(F.least(F.col("_level") * F.col("weight"), cap.cast("double")), cap.cast("double"))
    return shared.withColumn("target", target).drop("_level", "_below")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 7, block_words: int = BLOCK_WORDS,
                shard_words: int = SHARD_WORDS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Decide how many words the mix takes from each document, repeats counted.

    Sources in code-point order, null last, have the given weights in turn.  The
    mix is as large as the corpus, and no document is taken more than ``max_repeats`` times.
    Adds ``size`` (words), ``source_size``, ``target`` (of its source) and ``taken`` to the given columns;
    given ones with these names give way.

    A null text has no words.  Rows that repeat an id are mixed as separate
    documents.  The same rows and seed give the same mix.  An empty table gives no rows.
    """
    given = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ADDED])
    # Rows that share an id or have none are told apart by their texts.
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("_text"), given.alias("_given"))
    sizes = materialize(rows.drop("_given"), "mixing")
    # From here to the last joins there is one row per source, or per source and shard.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(F.col("place") - 1, F.lit(len(weights))))
    sources = targets(sources.withColumn("place", place).withColumn("weight", weight), max_repeats).withColumn(
        "blocks", F.round(F.sum("source_size").over(Window.partitionBy()) / block_words).cast("long"))
    sources = apportion(sources, [], "target", "blocks", ["place"]).select(
        F.col("source").alias("_source"), "source_size", "target", F.col("place").alias("_place"),
        F.col("quota").alias("_blocks"), F.ceil(F.greatest("source_size", F.lit(1)) / shard_words).alias("_shards"))
    sources = materialize(sources, "mixing")

    def sharded(table: DataFrame) -> DataFrame:
        found = table.join(sources, table["source"].eqNullSafe(sources["_source"])).drop("_source")
        return found.withColumn("_shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "_text"), "_shards"))

    shards = sharded(sizes).groupBy("_place", "_shard", "_blocks").agg(F.sum("size").alias("_words"))
    shards = apportion(shards, ["_place"], "_words", "_blocks", ["_shard"]).drop("_blocks")
    line = Window.partitionBy("_place", "_shard").orderBy(
        F.xxhash64(F.lit(seed + 1), "doc_id", "_text"), "doc_id", "_text")
    before = F.coalesce(F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = F.least(F.col("quota") * block_words, F.col("_words") * max_repeats)
    rounds = F.coalesce(F.floor(F.try_divide(wanted, F.col("_words"))), F.lit(0))
    rest = wanted - F.col("_words") * F.col("_rounds")
    part = F.greatest(F.least(F.col("size"), F.col("_rest") - F.col("_before")), F.lit(0))
    mixed = sharded(rows).join(shards, ["_place", "_shard"]).withColumn("_before", before)
    mixed = mixed.withColumn("_rounds", rounds).withColumn("_rest", rest)
    return mixed.select("_given.*", "size", "source_size", "target", (F.col("_rounds") * F.col("size") + part).alias("taken"))


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: each comes back as often as the mix takes it, the last time perhaps cut after a word.

    The columns stay; ``n_chars``, where there is one, follows the text.  Null and blank texts aren't taken.
    """
    return keep_columns(docs, lambda rows: _repeat_texts(rows, options), "doc_id", "source", "text", "n_chars")


def _repeat_texts(docs: DataFrame, options: dict) -> DataFrame:
    mixed = mix_sources(docs, **options).where("taken > 0")
    times = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("taken") - 1) / F.col("size"))))
    words = F.col("taken") - F.col("_time") * F.col("size")
    # Each piece is a word with the white space before it.
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(words >= F.col("size"), F.col("text")).otherwise(F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), ""))
    out = mixed.withColumn("_time", times).withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
