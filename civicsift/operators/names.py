"""Search for names that may be misspelled: all names within two edits, for all names at once.

Two names at most two edits apart become equal when at most two characters are deleted from
each, so names meet where they have such a shortened form in common.  A long name has too many of
these.  It is cut into three parts instead, of which two edits leave one unchanged, within two places
of where it was.  The exact edit distance decides about every pair that meets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsift.session import stored

EDITS = 2
LONG = 30  # characters from which on a name is looked up by its parts


def contact_names(contacts: DataFrame) -> DataFrame:
    """``name`` (first and last, lower-cased) and ``contacts``, how many have it; without both there is no name."""
    named = contacts.where("first_name <> '' AND last_name <> ''")
    return named.groupBy(F.lower(F.concat_ws(" ", "first_name", "last_name")).alias("name")).agg(F.count("*").alias("contacts"))


def _shortened(name: str) -> Column:
    """Hashes of a name with none, one or two characters deleted."""
    def without(text: str, at: str) -> str:
        return f"concat(left({text}, {at} - 1), substr({text}, {at} + 1))"

    once = f"transform(sequence(1, length({name})), i -> {without(name, 'i')})"
    twice = (f"flatten(transform(sequence(1, length({name}) - 1), i -> transform(sequence(i, length({name}) - 1), "
             f"j -> {without(without(name, 'i'), 'j')})))")
    return F.expr(f"transform(array_distinct(concat(array({name}), {once}, {twice})), v -> xxhash64(v))")


def _parts(name: str) -> Column:
    """Hashes of a name's three parts, each with its number and the name's length."""
    return F.expr(f"transform(sequence(0, {EDITS}), p -> xxhash64(length({name}), p, {_part(name, f'length({name})', '0')}))")


def _part(name: str, length: str, shift: str) -> str:
    """Where part ``p`` of a name of some length would be in ``name``, shifted by a few places."""
    begin, end = f"(p * {length}) div {EDITS + 1}", f"((p + 1) * {length}) div {EDITS + 1}"
    return f"substr({name}, CAST(greatest({begin} + {shift}, 0) + 1 AS INT), CAST({end} - {begin} AS INT))"


def _places(name: str) -> Column:
    """Hashes that :func:`_parts` gives for any name as long or up to two shorter that is within two edits."""
    return F.expr(
        f"array_distinct(flatten(flatten(transform(sequence(0, {EDITS}), less -> transform(sequence(0, {EDITS}), p -> transform("
        f"sequence(-{EDITS}, {EDITS}), s -> xxhash64(length({name}) - less, p, {_part(name, f'(length({name}) - less)', 's')})))))))"
    )


def similar_names(names: DataFrame) -> DataFrame:
    """All pairs of different names at most two edits apart, in both directions: ``search`` and ``name``.

    ``names`` has distinct values in ``name``.  An edit inserts, deletes or replaces one character.
    A name has about a hundred keys, so the keys are worked out by many tasks and always joined by a
    shuffle: Spark judges them by the size of the names and would broadcast them.
    """
    n = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = names.select("name").repartition(n, "name")
    size = F.length("name")
    short = names.where(size <= LONG).select("name", F.explode(_shortened("name")).alias("key"))
    other = short.select(F.col("name").alias("search"), "key")
    pairs = short.join(other.hint("merge"), "key").where("name < search").select("search", "name")
    long = names.where(size > LONG - EDITS)  # those just under the limit may be near a longer one
    probes = long.where(size > LONG).select(F.col("name").alias("search"), F.explode(_places("name")).alias("key"))
    parts = long.select("name", F.explode(_parts("name")).alias("key"))
    pairs = pairs.unionByName(probes.join(parts.hint("merge"), "key").where("name <> search").select("search", "name"))
    near = pairs.where(F.levenshtein("search", "name", EDITS) >= 0)
    return near.unionByName(near.select(F.col("name").alias("search"), F.col("search").alias("name"))).distinct()


def search_names(contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All names of the contacts with their number, and the pairs of similar names, both stored."""
    names = stored(contact_names(contacts), "contact-names")
    return names, stored(similar_names(names), "similar-names")
