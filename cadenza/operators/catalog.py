"""Catalogue lookups: songs by artist or album, episodes by podcast or host.

Requested keys are a DataFrame (one column) or a Python list; lists are
turned into a small DataFrame, so a lookup is always a join and never SQL
text with values spliced in. IDs compare exactly; names match on
``name_key`` (Unicode lower case, trailing spaces removed).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.text import name_key


def as_keys(spark_source: DataFrame, values: DataFrame | Iterable[str], name: str) -> DataFrame:
    """Requested values as a one-column DataFrame named ``name``, distinct."""
    if isinstance(values, DataFrame):
        column = values.columns[0]
        return values.select(F.col(column).cast("string").alias(name)).distinct()
    spark = spark_source.sparkSession
    schema = T.StructType([T.StructField(name, T.StringType(), True)])
    return spark.createDataFrame([(v,) for v in values], schema).distinct()


def _name_keys(source: DataFrame, names: DataFrame | Iterable[str]) -> DataFrame:
    return as_keys(source, names, "requested").select(name_key("requested").alias("name_key")).distinct()


def songs_by_artist(artists: DataFrame, sings: DataFrame, songs: DataFrame, ids: DataFrame | Iterable[str]) -> DataFrame:
    """Songs of each requested artist as main artist, with the artist's name.

    Guest credits are excluded and an artist with no songs gives no row.
    Columns: artist_id, artist_name, song_id, title, album_id, current_plays,
    royalty_rate, release_date.
    """
    wanted = as_keys(sings, ids, "artist_id")
    named = artists.select("artist_id", F.col("name").alias("artist_name")).distinct()
    return (
        sings.select("artist_id", "song_id")
        .distinct()
        .join(wanted, "artist_id", "left_semi")
        .join(named, "artist_id")
        .join(songs.select("song_id", "title", "album_id", "current_plays", "royalty_rate", "release_date"), "song_id")
        .select("artist_id", "artist_name", "song_id", "title", "album_id", "current_plays", "royalty_rate", "release_date")
    )


def songs_by_album(songs: DataFrame, albums: DataFrame, ids: DataFrame | Iterable[str]) -> DataFrame:
    """Songs on each requested album, with the album's attributes.

    Columns: song_id, title, release_date, current_plays, album_id,
    album_name, edition, release_year.
    """
    wanted = as_keys(albums, ids, "album_id")
    chosen = albums.join(wanted, "album_id", "left_semi").select(
        "album_id", F.col("name").alias("album_name"), "edition", "release_year"
    )
    return songs.select("song_id", "title", "release_date", "current_plays", "album_id").join(chosen, "album_id").select(
        "song_id", "title", "release_date", "current_plays", "album_id", "album_name", "edition", "release_year"
    )


def artists_named(artists: DataFrame, names: DataFrame | Iterable[str]) -> DataFrame:
    """Distinct artist_ids whose name matches any requested name."""
    keys = _name_keys(artists, names)
    return (
        artists.select("artist_id", name_key("name").alias("name_key"))
        .join(keys, "name_key", "left_semi")
        .select("artist_id")
        .distinct()
    )


def albums_named(albums: DataFrame, names: DataFrame | Iterable[str]) -> DataFrame:
    """Distinct album_ids whose name matches any requested name."""
    keys = _name_keys(albums, names)
    return (
        albums.select("album_id", name_key("name").alias("name_key"))
        .join(keys, "name_key", "left_semi")
        .select("album_id")
        .distinct()
    )


def songs_by_artist_name(artists: DataFrame, sings: DataFrame, songs: DataFrame, names: DataFrame | Iterable[str]) -> DataFrame:
    """Songs sung as main artist by artists whose name matches a requested name.

    Artists sharing a name all match. Columns: artist_id, song_id, title,
    album_id, release_date.
    """
    return (
        sings.select("artist_id", "song_id")
        .distinct()
        .join(artists_named(artists, names), "artist_id", "left_semi")
        .join(songs.select("song_id", "title", "album_id", "release_date"), "song_id")
        .select("artist_id", "song_id", "title", "album_id", "release_date")
    )


def songs_with_singers(songs: DataFrame, sings: DataFrame) -> DataFrame:
    """Every song once per distinct main artist, or once with a null artist if nobody sings it."""
    return songs.join(sings.select("artist_id", "song_id").distinct(), "song_id", "left")


def songs_by_album_name(albums: DataFrame, songs: DataFrame, sings: DataFrame, names: DataFrame | Iterable[str]) -> DataFrame:
    """Songs on albums whose name matches, one row per singer, keeping songs without one.

    Columns: album_id, album_name, song_id, title, release_date, artist_id.
    """
    chosen = albums.join(albums_named(albums, names), "album_id", "left_semi").select(
        "album_id", F.col("name").alias("album_name")
    )
    on_albums = songs.select("song_id", "title", "album_id", "release_date").join(chosen, "album_id")
    return songs_with_singers(on_albums, sings).select(
        "album_id", "album_name", "song_id", "title", "release_date", "artist_id"
    )


def songs_by_artist_or_album(
    artists: DataFrame,
    albums: DataFrame,
    songs: DataFrame,
    sings: DataFrame,
    artist_names: DataFrame | Iterable[str],
    album_names: DataFrame | Iterable[str],
) -> DataFrame:
    """Songs whose main artist or album matches a requested name.

    One row per (song, singer), singer null when nobody sings it; such a
    song is kept only through its album. The two conditions sit on two
    different outer sides, so both lookups stay outer joins with a flag.
    Columns: song_id, title, album_id, release_date, artist_id.
    """
    artist_hit = artists_named(artists, artist_names).withColumn("artist_match", F.lit(True))
    album_hit = albums_named(albums, album_names).withColumn("album_match", F.lit(True))
    rows = (
        songs_with_singers(songs.select("song_id", "title", "album_id", "release_date"), sings)
        .join(artist_hit, "artist_id", "left")
        .join(album_hit, "album_id", "left")
    )
    return rows.where(F.col("artist_match") | F.col("album_match")).select(
        "song_id", "title", "album_id", "release_date", "artist_id"
    )


def episodes_by_podcast(episodes: DataFrame, ids: DataFrame | Iterable[str], keep_empty: bool = False) -> DataFrame:
    """Episodes of each requested podcast.

    With ``keep_empty`` a requested podcast without episodes still gets one
    row with null episode columns. Columns: podcast_id, episode_id, title,
    release_date.
    """
    wanted = as_keys(episodes, ids, "podcast_id")
    listed = episodes.select("podcast_id", "episode_id", "title", "release_date")
    # Episodes stay on the streamed side of the join, where a podcast with a
    # very large share of all episodes can be split over several tasks.
    found = listed.join(wanted, "podcast_id", "left_semi")
    if not keep_empty:
        return found
    empty = wanted.join(listed.select("podcast_id").distinct(), "podcast_id", "left_anti").select(
        "podcast_id",
        F.lit(None).cast("string").alias("episode_id"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("date").alias("release_date"),
    )
    return found.unionByName(empty)


def episodes_by_host(runs: DataFrame, episodes: DataFrame, ids: DataFrame | Iterable[str] | None = None) -> DataFrame:
    """Episodes of the podcasts each host runs; a podcast with two hosts is listed under each.

    Columns: host_id, podcast_id, episode_id, title.
    """
    hosting = runs.select("host_id", "podcast_id")
    if ids is not None:
        hosting = hosting.join(as_keys(runs, ids, "host_id"), "host_id", "left_semi")
    return hosting.join(episodes.select("podcast_id", "episode_id", "title"), "podcast_id").select(
        "host_id", "podcast_id", "episode_id", "title"
    )
