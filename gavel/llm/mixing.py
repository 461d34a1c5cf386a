"""Mixing documents to target shares of sources, languages and topics by iterative proportional fitting.

Documents fall into cells, one for every combination of the dimensions' values.
Raking scales the cells' token weights so that one dimension's totals meet
their targets, then the next one's, round after round, until all targets hold
at once.  The targets add up to a stated share of all tokens, and a cell's weight
is the probability with which its documents are sampled.  No document can be
taken twice, so a cell that would need more than it has is taken whole and the
others make up for it; a rare value never lowers what is kept of the rest.

Everything here is a built-in DataFrame function.  Only the cell table is
iterated; its size is the number of combinations that occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.workspace import checkpoint_root

DIMENSIONS = ("source", "lang", "topic")
UNKNOWN = "unknown"
EVENNESS = 0.8       # targets are the observed shares to this power: 1 keeps them, 0 evens them out
KEPT = 0.5           # share of all tokens to keep
TOLERANCE = 1e-4     # largest relative miss of any target


def text_tokens(text: str = "text") -> Column:
    """Roughly the tokens of a text, one for every four bytes, whatever its script; 0 for a null text."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def even_targets(cells: DataFrame, dimensions: tuple[str, ...], evenness: float = EVENNESS,
                 kept: float = KEPT) -> dict[str, DataFrame]:
    """For each dimension (value, share): tempered shares of the tokens to keep.

    ``kept`` of all tokens in ``cells`` are shared out.  A value gets no more than
    it has; what it cannot fill goes to the others.
    """
    wanted = kept * (cells.agg(F.sum("tokens")).first()[0] or 0)
    targets = {}
    for name in dimensions:
        sums = cells.groupBy(name).agg(F.sum("tokens").alias("tokens")) \
            .withColumn("part", F.pow("tokens", F.lit(evenness))).checkpoint()
        scale, higher = -1.0, 0.0
        while higher > scale * (1 + 1e-9):  # each time, more values may turn out to be used up
            scale = higher
            whole = F.col("part") * scale >= F.col("tokens")
            used, parts = sums.agg(F.sum(F.when(whole, F.col("tokens"))), F.sum(F.when(~whole, F.col("part")))).first()
            higher = (wanted - (used or 0)) / parts if parts else scale
        share = F.least(F.col("part") * scale, F.col("tokens")) / (wanted or 1.0)
        targets[name] = sums.select(F.col(name).alias("value"), share.alias("share"))
    return targets


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE,
         most_rounds: int = 100, kept: float = 1.0, highest: float = float("inf")) -> DataFrame:
    """Adds ``weight`` to ``cells`` so that sums of tokens * weight meet every target share of the kept tokens.

    ``kept`` is the share of all tokens that the weighted sums add up to.  No weight
    exceeds ``highest``: cells that reach it stay there while the others of their
    value grow.  Values without a target are not scaled to one; targets without
    tokens are ignored.  If the targets contradict each other, the weights after
    ``most_rounds`` rounds are returned.
    """
    total = kept * (cells.agg(F.sum("tokens")).first()[0] or 0)
    fitted = cells.withColumn("weight", F.lit(float(kept)))
    for name, target in targets.items():
        fitted = fitted.join(target.select(F.col("value").alias(name), (F.col("share") * total).alias(f"{name} wanted")),
                             name, "left")
    fitted = fitted.checkpoint()
    columns = [c for c in fitted.columns if c != "weight"]
    taken, now, full = F.col("tokens") * F.col("weight"), F.col("now"), F.col("full")
    for _ in range(most_rounds):
        fitted = fitted.withColumn("miss", F.lit(0.0))
        for name in targets:
            alike, wanted = Window.partitionBy(name), F.col(f"{name} wanted")
            scale = F.when(now > wanted, wanted / now) \
                .when(now - full > 1e-9 * now, (wanted - full) / (now - full))
            fitted = fitted.select(
                "*", F.sum(taken).over(alike).alias("now"),
                F.sum(F.when(F.col("weight") >= highest, taken).otherwise(0.0)).over(alike).alias("full")).select(
                *columns, F.least(F.col("weight") * F.coalesce(scale, F.lit(1.0)), F.lit(highest)).alias("weight"),
                F.greatest("miss", F.when(now > 0, F.abs(wanted / now - 1))).alias("miss"))
        fitted = fitted.checkpoint()
        if (fitted.agg(F.max("miss")).first()[0] or 0) <= tolerance:
            break
    # The last scales can leave a full cell short of the highest weight by the tolerance.
    nearly = F.col("weight") >= highest * (1 - tolerance * len(targets))
    return fitted.select(*cells.columns, F.when(nearly, highest).otherwise(F.col("weight")).alias("weight"))


def mix(docs: DataFrame, topics: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS,
        evenness: float = EVENNESS, seed: int = 7, kept: float = KEPT) -> DataFrame:
    """The sampled rows of ``docs`` with all their columns and ``mix_probability``.

    ``docs`` holds (doc_id, text, source, lang), ``topics`` (doc_id, topic), one
    row per document at most.  About ``kept`` of all tokens remain.  Missing values form the category ``unknown``.
    Whether a document is sampled depends on its id and the seed alone.  Texts
    without tokens count in no share and are kept like their cell's others.
    """
    checkpoint_root(docs.sparkSession)
    facts = docs.select("doc_id", text_tokens().alias("tokens"), *[
        F.coalesce(F.col(n).cast("string"), F.lit(UNKNOWN)).alias(n) for n in dimensions if n != "topic"])
    facts = facts.join(topics.select("doc_id", F.col("topic").cast("string").alias("topic")), "doc_id", "left") \
        .fillna(UNKNOWN, ["topic"]).checkpoint()
    cells = facts.groupBy(*dimensions).agg(F.sum("tokens").alias("tokens")).checkpoint()
    weights = rake(cells, even_targets(cells, dimensions, evenness, kept), kept=kept, highest=1.0)
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    chosen = facts.drop("tokens").join(weights, list(dimensions)) \
        .select("doc_id", F.col("weight").alias("mix_probability")) \
        .where(place < F.col("mix_probability")).dropDuplicates(["doc_id"])
    return docs.drop("mix_probability").join(chosen, "doc_id") \
        .select(*[c for c in docs.columns if c != "mix_probability"], "mix_probability")
