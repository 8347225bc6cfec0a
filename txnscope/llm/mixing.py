"""Mixing sources to target weights by Sainte-Lague apportionment.

The words of each source are dealt to shards and cut into blocks of equal
length.  Blocks are seats: they go to the sources, and within a source to its
shards, by highest quotient ``target / (2 * seats + 1)``.  Each shard then takes
its quota as whole passes over its texts plus a seeded run of blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from txnscope.llm.stored import checkpoint
from txnscope.operators.joins import broadcast_if_small

BLOCK_WORDS = 64
SHARD_WORDS = 500_000
MAX_PASSES = 2
WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words split by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, share: float, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Words wanted from each row (source, source_size): weights repeat over the sources in code-point order, null last.

    All targets add up to ``share`` of all words.  None exceeds ``max_passes``
    times its source's size; what a full source leaves is shared by weight among the
    others.  Sources fill up in order of size per weight, so one running sum
    finds the level at which the rest stop.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "utf-8"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    full = F.col("source_size") * F.lit(max_passes)
    filling = Window.orderBy("fills_at", F.encode("source", "utf-8")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = sizes.withColumn("weight", weight.cast("double")).withColumn("fills_at", full / F.col("weight"))
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum(full).over(filling), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
    levels = ranked.withColumn("level", left / open_weight)
    level = F.max(F.when(F.col("fills_at") >= F.col("level"), F.col("level"))).over(everything)
    return levels.select(
        "source", "source_size",
        F.least(full.cast("double"), F.coalesce(F.col("weight") * level, full.cast("double"))).alias("target"),
    )


def apportion(parties: DataFrame, claim: str, seats: Column | str, within: list[str], order: list[str]) -> DataFrame:
    """``parties`` with integer ``quota``: seats of each group ``within`` shared by highest quotient ``claim / (2k + 1)``.

    A divisor slightly above and one slightly below the group's mean claim per seat
    bracket the result.  Seats above the upper one are certain; only the few
    between the two, at most about two per party, are ranked.
    """
    group = Window.partitionBy(*within)
    seats = F.col(seats) if isinstance(seats, str) else seats
    counted = (
        parties.withColumn("_seats", seats)
        .withColumn("_total", F.sum(claim).over(group))
        .withColumn("_half", F.count(F.lit(1)).over(group) / 2)
    )
    def reached(divisor: Column) -> Column:
        return F.when(F.col("_total") > 0, F.floor(F.col(claim) / divisor + 0.5)).otherwise(0)
    certain = F.when(F.col("_seats") > F.col("_half"), reached(F.col("_total") / (F.col("_seats") - F.col("_half")))).otherwise(0)
    possible = reached(F.col("_total") / (F.col("_seats") + F.col("_half") + 1))
    bracketed = counted.withColumn("_sure", certain).withColumn("_most", F.greatest(possible, "_sure"))
    bracketed = bracketed.withColumn("_open", F.col("_seats") - F.sum("_sure").over(group))
    contested = bracketed.withColumn("_seat", F.explode_outer(F.when(F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure"), F.col("_most") - 1))))
    quotient = F.col(claim) / (2 * F.col("_seat") + 1)
    best = Window.partitionBy(*within).orderBy(F.col("_seat").isNull(), quotient.desc(), *order)
    won = (F.col("_seat").isNotNull() & (F.row_number().over(best) <= F.col("_open"))).cast("long")
    return (
        contested.withColumn("_won", won).groupBy(*parties.columns)
        .agg((F.first("_sure") + F.sum("_won")).cast("long").alias("quota"))
    )


def _overlap(begin: Column, end: Column, low: Column, high: Column) -> Column:
    return F.greatest(F.least(end, high) - F.greatest(begin, low), F.lit(0))


def plan_mix(
    docs: DataFrame,
    share: float = 1.5,
    weights: tuple[int, ...] = WEIGHTS,
    seed: int = 17,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """One row per text: how many of its words the mix takes.

    Columns: key, draw, size, source_size, target, passes (whole passes over the
    text), head (words taken once more from the start of the text), tail (words
    taken once more from its end) and taken, the sum in words.  A partial pass cuts
    at most the two texts at its ends; all others are taken whole.

    The same rows and seed give the same mix.  A text that is null or has no words
    takes part with size 0; null sources form one source; repeated rows are
    texts of their own; an empty table gives no rows.
    """
    sized = checkpoint(docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"),
        F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("draw"),
    ))
    sources = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), share, weights, max_passes)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    sources = (
        apportion(sources, "target", blocks, [], ["source"])
        .withColumn("shards", F.ceil(F.greatest("source_size", F.lit(1)) / shard_words))
        .withColumnRenamed("source", "name").withColumnRenamed("quota", "source_blocks")
    )
    dealt = (
        sized.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("shard", F.pmod(F.shiftright("draw", 20), "shards")).drop("name", "shards")
    )
    party = ["source", "source_blocks", "shard"]
    shards = apportion(dealt.groupBy(*party).agg(F.sum("size").alias("shard_size")), "shard_size", "source_blocks", ["source"], ["shard"])
    shards = shards.select(F.col("source").alias("name"), F.col("shard").alias("number"), "shard_size", "quota")
    line = Window.partitionBy("source", "shard").orderBy("draw", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        dealt.join(broadcast_if_small(shards), F.col("source").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("number")))
        .withColumn("end", F.sum("size").over(line)).withColumn("begin", F.col("end") - F.col("size"))
    )
    length = F.greatest("shard_size", F.lit(1))
    wanted = F.least(F.col("quota") * block_words, F.col("shard_size") * max_passes)
    first_block = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.ceil(length / block_words))
    once_more = (
        placed.withColumn("passes", F.floor(wanted / length)).withColumn("low", first_block * block_words)
        .withColumn("high", F.col("low") + wanted - F.col("passes") * F.col("shard_size"))
    )
    begin, end = F.col("begin"), F.col("end")
    inside = _overlap(begin, end, F.col("low"), F.col("high"))
    wrapped = _overlap(begin, end, F.lit(0), F.col("high") - F.col("shard_size"))
    from_start = (begin >= F.col("low")) & (inside > 0)
    return once_more.select(
        "key", "draw", "size", "source_size", "target", "passes",
        (F.when(from_start, inside).otherwise(0) + wrapped).alias("head"),
        F.when(from_start, 0).otherwise(inside).alias("tail"),
        (F.col("passes") * F.col("size") + inside + wrapped).alias("taken"),
    )


def _first_words(text: Column, count: Column, from_end: Column) -> Column:
    """The first (or last) ``count`` words of a text with the white space after each."""
    words = F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    count = count.cast("int")
    return F.array_join(F.slice(words, F.when(from_end, -count).otherwise(1), count), "")


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 17, **options) -> DataFrame:
    """``docs`` as the mix takes them: rows repeat once per pass, columns stay as they are.

    A text at the edge of a partial pass is cut there, between two words.  Texts of
    which nothing is taken, and those without words, are left out.
    """
    plan = plan_mix(docs, key=key, text=text, seed=seed, **options)
    part = F.struct(F.col("size").alias("words"), F.lit(False).alias("from_end"))
    head, tail = F.struct(F.col("head").alias("words"), F.lit(False).alias("from_end")), F.struct(F.col("tail").alias("words"), F.lit(True).alias("from_end"))
    parts = F.filter(F.concat(F.array_repeat(part, F.col("passes").cast("int")), F.array(head, tail)), lambda x: x["words"] > 0)
    # Rows that repeat in every column are told apart by their number.
    nth = F.row_number().over(Window.partitionBy("mix.key", "mix.draw").orderBy("mix.draw"))
    plan = plan.select(F.struct("key", "draw").alias("mix"), "size", "taken", parts.alias("parts")).withColumn("nth", nth).where("taken > 0")
    row = docs.select(F.struct("*").alias("row"), F.struct(F.col(key).alias("key"), F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("draw")).alias("mix"))
    row = row.withColumn("nth", nth)
    same = row["mix"]["draw"].eqNullSafe(plan["mix"]["draw"]) & row["mix"]["key"].eqNullSafe(plan["mix"]["key"]) & (row["nth"] == plan["nth"])
    taken = row.join(plan, same).select("row", "size", F.explode("parts").alias("part"))
    whole = F.col("row")[text]
    cut = F.when(F.col("part.words") == F.col("size"), whole).otherwise(_first_words(whole, F.col("part.words"), F.col("part.from_end")))
    return taken.select(*((cut if c == text else F.col("row")[c]).alias(c) for c in docs.columns))
