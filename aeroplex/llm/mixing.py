"""Mixes the sources of a corpus by temperature.

A source with the share p of all tokens gets a weight in proportion to p ** exponent:
1 leaves the corpus as it is, 0 makes all sources equal. The exponent is found by
bisection so that the mix meets a target, either its entropy or how much more often
the most repeated source is seen than the least.

The weights become whole blocks of documents: every source is dealt into blocks by a
hash, each pass over it has its own permutation of them, and the last pass ends where
the source's budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aeroplex.llm.tables import stored

BLOCKS = 256
#: Halvings of the exponent's range worked out in one pass, and passes.
HALVINGS, PASSES = 6, 4


def estimated_tokens(text: str) -> Column:
    """A quarter of a text's bytes, which holds for all scripts; at least 1, so that empty documents have a share too."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("long")


def exponent(totals: DataFrame, entropy: float | None = None, repeats: float | None = None) -> float:
    """Bisects the exponent for a table of ``tokens`` by source.

    entropy: the mix has this many nats or more, if equal sources have, and is as
    close to the corpus as that allows. repeats: no source is seen more than so many
    times as often as another, and the mix is as even as that allows.
    """
    if (entropy is None) == (repeats is None):
        raise ValueError("give either an entropy or a limit of repeats")
    low, high = 0.0, 1.0
    whole = totals.agg(F.sum("tokens")).first()[0] or 1
    share = totals.select((F.col("tokens") / whole).alias("p"))
    for _ in range(PASSES):
        steps = 1 << HALVINGS
        tried = share.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps)))).withColumn("e", low + F.col("step") * (high - low) / steps)
        weight, seen = F.pow("p", "e"), F.pow("p", F.col("e") - 1)
        by_step = tried.groupBy("step").agg(
            (F.log(F.sum(weight)) - F.sum(weight * F.log(weight)) / F.sum(weight)).alias("entropy"),
            (F.max(seen) / F.min(seen)).alias("repeats"),
        )
        if entropy is not None:
            step = by_step.where(F.col("entropy") >= entropy).agg(F.max("step")).first()[0] or 0
            low, high = low + step * (high - low) / steps, low + min(step + 1, steps) * (high - low) / steps
        else:
            step = by_step.where(F.col("repeats") <= repeats).agg(F.min("step")).first()[0]
            step = steps if step is None else step
            low, high = low + max(step - 1, 0) * (high - low) / steps, low + step * (high - low) / steps
    return low if entropy is not None else high


def mixed(docs: DataFrame, source: str = "source", key: str = "doc_id", text: str = "text", entropy: float | None = None, repeats: float | None = None, budget: int | None = None, tokens: str | None = None) -> DataFrame:
    """The documents of a mix, each as often as its block is in it.

    budget: tokens of the whole mix. Without one, the mix is the smallest that has
    every document at least once. tokens: a column with each document's tokens; without
    one they are estimated from the text. A null source is a source of its own. A key
    that occurs again counts, and is mixed, each time.

    Added columns (replaced if there are any): ``mix_pass`` from 1, and
    ``mix_position`` from 0 to 1, by which the sources run evenly through the mix.
    """
    docs = docs.drop("mix_pass", "mix_position")
    block = F.pmod(F.xxhash64(F.col(key)), F.lit(BLOCKS)).cast("int")
    count = estimated_tokens(text) if tokens is None else F.greatest(F.lit(1), F.coalesce(F.col(tokens), F.lit(0))).cast("long")
    blocks = stored(docs.select(F.col(source).alias("mix_source"), block.alias("mix_block"), count.alias("n")).groupBy("mix_source", "mix_block").agg(F.sum("n").alias("n")))
    totals = stored(blocks.groupBy("mix_source").agg(F.sum("n").alias("tokens")))
    power = exponent(totals, entropy, repeats)
    weight = F.pow("tokens", F.lit(power))
    weights, least = totals.agg(F.sum(weight), F.min(weight / F.col("tokens"))).first()
    size = 1 / (least or 1) if budget is None else budget / (weights or 1)
    rates = totals.select(F.col("mix_source").alias("s"), "tokens", F.round(weight * size / F.col("tokens"), 6).alias("rate"))

    passes = blocks.join(rates, F.col("mix_source").eqNullSafe(F.col("s"))).where("rate > 0")
    passes = passes.withColumn("mix_pass", F.explode(F.sequence(F.lit(1), F.ceil("rate").cast("int"))))
    order = Window.partitionBy("mix_source", "mix_pass").orderBy(F.xxhash64("mix_block", "mix_pass"), "mix_block").rowsBetween(Window.unboundedPreceding, -1)
    passes = passes.withColumn("before", F.coalesce(F.sum("n").over(order), F.lit(0)))
    # A block of the last pass is in if more than half of it fits the budget.
    passes = passes.where("mix_pass <= rate or before + n / 2 < (rate - mix_pass + 1) * tokens")
    plan = stored(passes.select("mix_source", "mix_block", "mix_pass", ((F.col("mix_pass") - 1 + F.col("before") / F.col("tokens")) / F.col("rate")).alias("mix_position")))
    plan = plan.withColumnsRenamed({"mix_source": "__source", "mix_block": "__block"})
    return docs.join(plan, docs[source].eqNullSafe(plan["__source"]) & (F.pmod(F.xxhash64(docs[key]), F.lit(BLOCKS)).cast("int") == plan["__block"])).drop("__source", "__block")
