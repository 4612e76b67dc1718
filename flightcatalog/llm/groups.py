"""Group rows that are linked through shared buckets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightcatalog.llm.tables import by_keys, stored


def connected(links: DataFrame) -> DataFrame:
    """Groups of the graph with edges (a, b): id and group, the smallest id in it.

    Every round each node takes the smallest label next to it, then the label
    of its label, until nothing changes.  Labels stay in stored tables.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = stored(
        edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("group")),
        "labels",
    )
    while True:
        near = (
            edges.join(labels, edges["b"] == labels["id"])
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("group").alias("near"))
        )
        lower = labels.join(near, "id").select("id", "group", F.least("group", "near").alias("next"))
        target = labels.select(F.col("id").alias("next"), F.col("group").alias("beyond"))
        new = stored(
            lower.join(target, "next").select("id", "beyond", (F.col("beyond") != F.col("group")).alias("changed")),
            "labels",
        )
        labels = new.select("id", F.col("beyond").alias("group"))
        if new.filter("changed").isEmpty():
            return labels


def linked_groups(
    buckets: DataFrame,
    near: Callable[[Column, Column], Column],
    verify: Callable[[DataFrame], DataFrame],
    details: DataFrame | None = None,
    closer: Callable[[Column, Column, Column], Column] | None = None,
) -> DataFrame:
    """Groups of rows (bucket, id, traits) that meet in a bucket and pass ``verify``.

    ``near(traits, traits)`` is a cheap condition that every true link meets;
    ``verify`` keeps the true links of a table (a, b).  First each row is tested
    against the smallest id of its bucket, which settles a bucket of copies in
    one test a row.  Then rows that are still apart from that group are tested
    against the rest of the bucket, so no link is lost, while a large group
    never forms all its pairs.  ``closer(details, details, bucket)`` may narrow
    the pairs of that second pass by a table ``details`` (id, details); it must
    hold for every true link in at least one bucket.  Returns id and group for
    all linked rows.
    """
    # Both uses below read one exchange.
    buckets = buckets.repartition("bucket")
    first = buckets.groupBy("bucket").agg(
        F.min(F.struct("id", "traits")).alias("first"), F.count(F.lit(1)).alias("members")
    )
    # A bucket of two has one pair; its second row is enough, if the two can be linked.
    useful = (F.col("members") > 2) | ((F.col("id") != F.col("first.id")) & near(F.col("traits"), F.col("first.traits")))
    shared = stored(buckets.join(first.filter("members > 1"), "bucket").filter(useful), "buckets")

    candidates = shared.filter((F.col("id") != F.col("first.id")) & near(F.col("traits"), F.col("first.traits")))
    links = stored(verify(candidates.select(F.col("first.id").alias("a"), F.col("id").alias("b")).distinct()), "links")
    groups = connected(links)

    own = groups.select("id", F.col("group").alias("_own"))
    lead = groups.select(F.col("id").alias("_first"), F.col("group").alias("_lead"))
    members = (
        shared.filter("members > 2")  # the only pair of two has been tested
        .select("bucket", "id", "traits", F.col("first.id").alias("_first"))
        .join(own, "id", "left")
        .join(lead, "_first", "left")
        .select(
            "bucket",
            "id",
            "traits",
            (F.col("id") == F.col("_first")).alias("tested"),
            F.coalesce("_own", "id").alias("own"),
            F.coalesce("_lead", "_first").alias("lead"),
        )
    )
    members = stored(members, "members")
    # A first row is in its own lead's group, so rows still apart are never tested ones.
    open_buckets = members.filter("own != lead").select("bucket").distinct()
    rest = members.filter("NOT tested").join(open_buckets, "bucket", "left_semi")
    if details is not None:
        # Few rows are left by now; the details of all others stay out of the shuffle.
        rest = rest.join(by_keys(details, "id", rest.select("id"))[0], "id")
    apart, rest = rest.filter("own != lead").alias("x"), rest.alias("y")
    condition = F.expr("x.bucket = y.bucket AND x.own != y.own") & near(F.col("x.traits"), F.col("y.traits"))
    if closer is not None:
        condition &= closer(F.col("x.details"), F.col("y.details"), F.col("x.bucket"))
    pairs = apart.join(rest, condition)
    pairs = pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    more = stored(verify(pairs), "links")
    return groups if more.isEmpty() else connected(links.union(more))
