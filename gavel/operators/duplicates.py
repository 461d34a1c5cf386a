"""People registered under several ids: nearly equal names and card numbers.

Two card numbers that are at most one edit apart have something in common: the
number itself, or what is left without one of its digits.  People are compared
only if they share such a remainder.  Where many different names share one, a
name is cut into three pieces as well: two edits leave at least one of them whole,
moved by two places at most, so only names that share a piece are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.operators.graph import connected_components
from gavel.operators.skew import join_split

NAME_EDITS = 2
CARD_EDITS = 1
CROWD = 100   # names with a common remainder that are all compared with each other
ENTRIES_PER_PART = 20_000   # people whose remainders one task counts


def _remainders(card: Column) -> Column:
    shorter = F.transform(F.sequence(F.lit(1), F.length(card)),
                          lambda i: F.concat(F.substring(card, F.lit(1), i - 1), F.substring(card, i + 1, F.length(card))))
    return F.array_distinct(F.array_append(shorter, card))


def _piece(name: Column, length: Column, place: Column, moved: Column) -> Column:
    """Piece ``place`` of a name of ``length`` letters, looked for ``moved`` places further on in ``name``."""
    pieces = NAME_EDITS + 1
    start = F.floor(length * place / pieces)
    size = F.floor(length * (place + 1) / pieces) - start
    text = F.when(start + moved >= 0, F.substring(name, (start + moved + 1).cast("int"), size.cast("int")))
    return F.concat_ws(":", length, place, text)


def _pieces(name: Column, moves: int) -> Column:
    """A name's own pieces, or with ``moves`` all that a name within as many edits may have."""
    around = F.sequence(F.lit(-moves), F.lit(moves)) if moves else F.array(F.lit(0))
    places = F.sequence(F.lit(0), F.lit(NAME_EDITS))
    return F.array_distinct(F.flatten(F.flatten(F.transform(around, lambda longer: F.transform(
        places, lambda place: F.transform(around, lambda moved: _piece(name, F.length(name) + longer, place, moved)))))))


def _shared_remainders(people: DataFrame) -> DataFrame:
    """(rest, id, name, card): the remainders that an entry has in common with others, as hashes.

    A card has one remainder per digit and most belong to nobody else, so they are
    counted without names, in as many parts as the number of ``people`` asks for.
    """
    parts = 1 + people.count() // ENTRIES_PER_PART
    hashes = F.array_distinct(F.transform(_remainders(F.col("card")), lambda rest: F.xxhash64(rest)))
    keyed = people.select("id", "card").repartition(parts, "id").select("id", F.explode(hashes).alias("rest")) \
        .repartition(parts, "rest")
    shared = keyed.groupBy("rest").agg(F.count(F.lit(1)).alias("entries")).where("entries > 1").select("rest")
    return keyed.join(shared, "rest", "left_semi").join(people, "id")


def _links(people: DataFrame) -> DataFrame:
    """(a, b): different (name, card) entries of ``people`` that are within the allowed edits."""
    keyed = _shared_remainders(people).checkpoint()
    crowded = keyed.groupBy("rest").agg(F.count_distinct("name").alias("names")).where(F.col("names") > CROWD) \
        .select("rest", F.lit(True).alias("crowded"))
    keyed = keyed.join(crowded, "rest", "left")

    def side(suffix: str, moves: int) -> DataFrame:
        pieces = F.when(F.col("crowded"), _pieces(F.col("name"), moves)).otherwise(F.array(F.lit("")))
        return keyed.select("rest", F.explode(pieces).alias("piece"),
                            *[F.col(c).alias(f"{c}_{suffix}") for c in ("id", "name", "card")])

    return side("a", 0).join(side("b", NAME_EDITS), ["rest", "piece"]).where(
        (F.col("id_a") != F.col("id_b"))
        & (F.levenshtein("name_a", "name_b", NAME_EDITS) >= 0)
        & (F.levenshtein("card_a", "card_b", CARD_EDITS) >= 0)).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def linked_ids(persons: DataFrame) -> DataFrame:
    """(id, person, ids): ids that stand for the same person, the smallest of them, and their number.

    ``persons`` has one row per id with name and creditCard.  Names count in lower
    case and with single spaces, cards by their digits; whoever lacks either is
    linked to nobody.
    """
    name = F.trim(F.regexp_replace(F.lower("name"), r"(?U)\s+", " "))
    card = F.regexp_replace("creditCard", "[^0-9]", "")
    known = persons.select("id", name.alias("name"), card.alias("card")).where("name <> '' AND card <> ''").checkpoint()
    # Equal entries are linked to the smallest of them, which alone is compared with others.
    entries = known.groupBy("name", "card").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("times")).checkpoint()
    equal = known.join(entries.where(F.col("times") > 1), ["name", "card"]).where(F.col("id") != F.col("first")) \
        .select(F.col("first").alias("a"), F.col("id").alias("b"))
    links = _links(entries.select(F.col("first").alias("id"), "name", "card")).unionAll(equal)
    people = connected_components(links, "a", "b")
    sizes = people.groupBy("component").agg(F.count(F.lit(1)).alias("ids"))
    return join_split(people, sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("person"), "ids")
