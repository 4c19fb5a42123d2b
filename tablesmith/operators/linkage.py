"""People registered more than once, told by equal names and e-mail addresses that differ by at most one typing error.

A typing error is one character inserted, removed or replaced, or two neighbours swapped. Addresses are not compared with
each other: two of them are one error apart exactly when they meet under a common key, so the work grows with their number and length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.expressions import unicode_trim
from tablesmith.operators.components import components


def _without(text: Column, i: Column) -> Column:
    return F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))


def _error_keys(text: Column) -> Column:
    """Keys under which all addresses are one error apart: the place of a replaced character, or of two swapped ones."""

    def replaced(i: Column) -> Column:
        return F.concat(F.lit("r"), i.cast("string"), F.lit(":"), _without(text, i))

    def swapped(i: Column) -> Column:
        a, b = F.substring(text, i, F.lit(1)), F.substring(text, i + 1, F.lit(1))
        pair = F.concat(F.least(a, b), F.greatest(a, b))
        return F.concat(F.lit("s"), i.cast("string"), F.lit(":"), F.substring(text, F.lit(1), i - 1), pair, F.substring(text, i + 2, F.char_length(text)))

    places = F.sequence(F.lit(1), F.char_length(text))
    return F.concat(F.transform(places, replaced), F.transform(F.slice(places, 1, F.char_length(text) - 1), swapped))


def linked_people(registrations: DataFrame, name: str = "member_name", email: str = "email") -> DataFrame:
    """``registrations`` that belong to a person with at least two, with ``person``, a number equal for the same person.

    Names are compared without white space and case, addresses without surrounding white space and case. A registration
    without a name or an address is linked with none. Links of links count.
    """
    keyed = registrations.withColumns({
        "_name": F.lower(F.regexp_replace(name, r"[\s\p{Z}]+", "")), "_email": F.lower(unicode_trim(email))})
    # equal registrations are one node; a name with a single address needs no search
    nodes = keyed.where("_email <> '' and _name is not null").groupBy("_name", "_email").agg(F.count(F.lit(1)).alias("_copies"))
    nodes = nodes.withColumn("_node", F.monotonically_increasing_id()).checkpoint()
    several = nodes.groupBy("_name").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_name")
    open_ = nodes.join(several, "_name", "left_semi")
    keys = open_.select("_name", "_node", F.explode(_error_keys(F.col("_email"))).alias("_key"))
    least = keys.groupBy("_name", "_key").agg(F.min("_node").alias("b"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    one_apart = keys.join(least, ["_name", "_key"]).select(F.col("_node").alias("a"), "b")
    shorter = open_.select("_name", F.col("_node").alias("a"), F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.char_length("_email")), lambda i: _without(F.col("_email"), i)))).alias("_email"))
    removed = shorter.join(open_, ["_name", "_email"]).select("a", F.col("_node").alias("b"))
    groups = components(one_apart.unionByName(removed)).withColumnRenamed("id", "_node")
    people = nodes.join(groups, "_node", "left").select("_name", "_email", "_copies", F.coalesce("component", "_node").alias("person"))
    several_rows = people.groupBy("person").agg(F.sum("_copies").alias("_rows")).where("_rows > 1").select("person")
    return keyed.join(people.join(several_rows, "person"), ["_name", "_email"]).select(*registrations.columns, "person")
