"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """(id, component) for every id that has a link; component is the smallest id that can be reached.

    ``links`` has the columns a and b. Each round ties every id to the smallest one near it,
    first among larger neighbours, then among smaller ones, until only stars are left; the rounds
    needed grow with the logarithm of the longest chain. Minima are aggregated
    before the shuffle, so an id with very many links is no special case. Each
    round's links are written to the checkpoint folder.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct().checkpoint()
    for _ in range(most_rounds):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(near, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b").distinct()
        small = large.groupBy("a").agg(F.min("b").alias("low"))
        new = (large.join(small, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
               .unionByName(small.select("a", F.col("low").alias("b"))).distinct().checkpoint())
        # Stars alone are left once no centre is itself tied to a smaller id and nobody has two centres.
        crossed = new.join(new.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        twice = new.groupBy("a").count().filter("count > 1").select(F.lit(1))
        links = new
        if not crossed.select(F.lit(1)).unionAll(twice).take(1):
            break
    else:
        raise RuntimeError(f"the links have not settled in {most_rounds} rounds")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
