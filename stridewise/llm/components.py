"""Connected components of links that are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridewise.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and the smallest id it is connected to, ``component``, for all ids in ``links``.

    ``links`` has two bigint columns; direction, repeats and loops don't
    matter.  Each round ties an id's neighbours to its smallest neighbour,
    first the larger ones, then the smaller ones, until every id is tied to its
    smallest.  Rounds grow with the logarithm of a component's size, and each
    stores its links, so no id's neighbours ever meet in one place.
    """
    a, b = links.columns
    edges = stored(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        tied = larger.join(least, "u")
        edges = stored(tied.select(F.col("v").alias("u"), F.col("least").alias("v")).union(least).where("u != v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    tied = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return tied.union(tied.select("component", "component").distinct())
