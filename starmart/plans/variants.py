"""Stores and suppliers entered in several ways: one group for the variants of a business.

Two rows are variants of each other when five of their seven attributes are equal
and the other two don't contradict: each is equal or missing on one side. Such
pairs can be many, so rows aren't compared. Each row is listed under every choice
of five attributes it has, and what the remaining two allow decides which rows of
a list belong together. The work is linear in the rows, however alike they are.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.model import DimensionSpec
from starmart.operators.components import connected_components

#: So many attributes must be present and equal.
EQUAL = 5


def comparable_text(c: str) -> Column:
    """Text in lower case, blanks as single spaces and none at the ends; '' when missing."""
    return F.coalesce(F.lower(F.trim(F.regexp_replace(c, "[ \t]+", " "))), F.lit(""))


def _lists(attributes: list[str]) -> Column:
    """For every choice of five attributes that a row has: the choice, their values, the others'."""
    lists = []
    for number, chosen in enumerate(combinations(attributes, EQUAL)):
        one, other = [F.col(a) for a in attributes if a not in chosen]
        present = F.lit(True)
        for a in chosen:
            present = present & (F.col(a) != "")
        lists.append(F.when(present, F.struct(
            F.lit(number).alias("choice"), F.array(*chosen).alias("equal"), one.alias("x"),
            other.alias("y"))))
    return F.filter(F.array(*lists), lambda c: c.isNotNull())


def _gathered() -> Column:
    """The groups of a list that a row joins if both proofs are found among their rows.

    Rows with the same two other values belong together. So do rows that share one of
    them if some row lacks the other, all rows of the list if some row lacks both, and
    the rows lacking exactly one if there are some of either kind.
    """
    x, y, none, yes = F.col("x"), F.col("y"), F.lit(""), F.lit(True)

    def group(kind: str, x: Column, y: Column, one: Column, other: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), x.alias("gx"), y.alias("gy"),
                        one.alias("one"), other.alias("other"))

    return F.filter(F.array(
        group("same", x, y, yes, yes), group("x", x, none, y == "", yes), group("y", none, y, x == "", yes),
        group("all", none, none, (x == "") & (y == ""), yes),
        F.when((x == "") != (y == ""), group("either", none, none, x == "", y == ""))),
        lambda g: g.isNotNull())


def variant_links(rows: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Links (a, b) that connect exactly the rows that are variants, directly or through others."""
    compared = rows.select(F.col(key).alias("a"), *[comparable_text(a).alias(a) for a in attributes])
    listed = compared.select("a", F.inline(_lists(attributes)))
    joined = listed.select("a", "choice", "equal", F.inline(_gathered()))
    group = ["choice", "equal", "kind", "gx", "gy"]
    hubs = (joined.groupBy(*group)
            .agg(F.min("a").alias("b"), F.count("*").alias("rows"), F.bool_or("one").alias("one"),
                 F.bool_or("other").alias("other"))
            .where("one AND other AND rows > 1").select(*group, "b"))
    return joined.join(hubs, group).where("a != b").select("a", "b").distinct()


def variant_groups(dimension: DataFrame, spec: DimensionSpec, name: str) -> DataFrame:
    """Every row of a dimension with its group: the smallest key among its variants, and their number."""
    found = connected_components(variant_links(dimension, spec.key, spec.attributes))
    members = (dimension.select(F.col(spec.key).alias("member_key"))
               .join(found.toDF("member_key", "group_key"), "member_key", "left")
               .select("member_key", F.coalesce("group_key", "member_key").alias("group_key")))
    sizes = members.groupBy("group_key").agg(F.count("*").alias("group_size"))
    return members.join(sizes, "group_key").select(
        F.lit(name).alias("dimension"), "member_key", "group_key", "group_size")
