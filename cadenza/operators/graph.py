"""Connected components of the artist collaboration graph.

Artists are linked by a guest credit (main artist and guest of one song) or
by singing the same song as main artists. Components are found with the
alternating large-star / small-star algorithm (Kiveris, Lattanzi, Mirrokni,
Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond",
SoCC 2014): each round is a grouped minimum and a join over the edge list,
and the number of rounds grows with the logarithm of the graph size, not
its diameter. The edge list is written to the session's checkpoint folder
after every step, so lineage stays short and a lost executor only repeats
the current step. A short edge list is kept in one partition: its steps then
shuffle nothing, where each shuffle would write files for every partition.

A song's main artists are linked as a star to the song's smallest artist
(never as all pairs), which keeps the same components with one edge per
credit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import checkpoint_root

#: Links that stay in one partition; longer lists are spread.
LINKS_TOGETHER = 1 << 18


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the session's shared checkpoint folder for ``DataFrame.checkpoint``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def collaboration_edges(artists: DataFrame, collaborates: DataFrame, sings: DataFrame) -> DataFrame:
    """Undirected links between catalogued artists as (src, dst) with src > dst, distinct."""
    nodes = artists.select(F.col("artist_id").alias("id")).distinct()
    credits = collaborates.select(F.col("main_artist_id").alias("a"), F.col("guest_artist_id").alias("b"))
    known_sings = sings.select("artist_id", "song_id").join(
        nodes.withColumnRenamed("id", "artist_id"), "artist_id", "left_semi"
    )
    song_min = known_sings.groupBy("song_id").agg(F.min("artist_id").alias("b"))
    shared = known_sings.join(song_min, "song_id").select(F.col("artist_id").alias("a"), "b")
    links = (
        credits.unionByName(shared)
        .join(nodes.withColumnRenamed("id", "a"), "a", "left_semi")
        .join(nodes.withColumnRenamed("id", "b"), "b", "left_semi")
        .where(F.col("a") != F.col("b"))
    )
    return links.select(
        F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst")
    ).distinct()


def _stored(df: DataFrame, together: bool) -> DataFrame:
    """The rows written to the checkpoint folder, and known to be in one partition if they are to stay ``together``."""
    return df.checkpoint().coalesce(1) if together else df.checkpoint()


def _large_star(edges: DataFrame, together: bool = False) -> DataFrame:
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    # Written out, so that the join shuffles both sides and a hub's links can be split.
    low = _stored(both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u")), together)
    return (
        both.where(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame, together: bool = False) -> DataFrame:
    # Edges point from larger to smaller (src > dst); each node links itself
    # and its smaller neighbours to the smallest of them.
    low = _stored(edges.groupBy("src").agg(F.min("dst").alias("m")), together)
    linked = edges.join(low, "src").select(F.col("dst").alias("src"), "m").unionByName(
        low.select("src", "m")
    )
    return linked.select("src", F.col("m").alias("dst")).where(F.col("src") != F.col("dst")).distinct()


def _same(a: DataFrame, b: DataFrame) -> bool:
    """Whether two distinct edge lists are equal, in one job."""
    left = a.withColumn("_in_a", F.lit(True))
    right = b.withColumn("_in_b", F.lit(True))
    differ = left.join(right, ["src", "dst"], "full_outer").where(F.col("_in_a").isNull() | F.col("_in_b").isNull())
    return differ.isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Map every node that has a link to the smallest node of its component.

    ``edges`` are (src, dst) with src > dst. Returns (id, component).
    Raises if the edge list has not settled after ``max_rounds`` rounds,
    which does not happen for a finite graph well before that.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    current = edges.checkpoint()
    together = current.count() <= LINKS_TOGETHER
    if together:
        current = current.coalesce(1)
    for _ in range(max_rounds):
        large = _stored(_large_star(current, together), together)
        small = _stored(_small_star(large, together), together)
        if _same(small, current):
            break
        current = small
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    # Settled: every non-minimal node points straight at its component's minimum.
    members = current.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    roots = current.select(F.col("dst").alias("id"), F.col("dst").alias("component"))
    return members.unionByName(roots).groupBy("id").agg(F.min("component").alias("component"))


def collaboration_clusters(artists: DataFrame, collaborates: DataFrame, sings: DataFrame) -> DataFrame:
    """Cluster of every catalogued artist: smallest artist_id of its component and its size.

    An artist without links is a cluster of one. Columns: artist_id,
    cluster_id, cluster_size.
    """
    nodes = artists.select("artist_id").distinct()
    components = connected_components(collaboration_edges(artists, collaborates, sings))
    assigned = nodes.join(
        components.select(F.col("id").alias("artist_id"), "component"), "artist_id", "left"
    ).select("artist_id", F.coalesce("component", "artist_id").alias("cluster_id"))
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return assigned.join(sizes, "cluster_id").select("artist_id", "cluster_id", "cluster_size")
