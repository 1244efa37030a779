"""Groups of records that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecraft.session import shared_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``smallest``, the smallest id it is linked with, for every id in ``links(a, b)``.

    Every round, an id takes the smallest label among its neighbours' and then
    that label's own label, so labels travel ever further at a time.  Each round
    is a few joins on ids and is checkpointed, so a lost executor costs one round.
    """
    shared_dir(links.sparkSession)
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("smallest")).checkpoint()
    while True:
        heard = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("smallest").alias("heard"))
        nearer = labels.join(heard, labels.id == heard.a).select("id", F.col("smallest").alias("before"), F.least("smallest", "heard").alias("now"))
        onward = labels.select(F.col("id").alias("now"), F.col("smallest").alias("onward"))
        moved = nearer.join(onward, "now").select("id", "before", F.least("now", "onward").alias("smallest")).checkpoint()
        labels = moved.select("id", "smallest")
        if moved.where("before <> smallest").isEmpty():
            return labels
