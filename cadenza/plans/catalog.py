"""Catalogue lookup jobs.

The requested keys and names are DataFrames derived from the tables (for
example every artist, or the names of one label's artists), so a lookup
over the whole catalogue is one distributed join and never a driver-side
list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import catalog
from cadenza.sources.tables import Tables


def songs_by_artist(spark: SparkSession, root: str) -> DataFrame:
    """Songs of every artist as main artist, with the artist's name."""
    t = Tables(spark, root)
    return catalog.songs_by_artist(t["artists"], t["sings"], t["songs"], t["artists"].select("artist_id"))


SONGS_BY_ARTIST_SQL = """
SELECT g.artist_id, a.name AS artist_name, s.song_id, s.title, s.album_id, s.current_plays, s.royalty_rate, s.release_date
FROM (SELECT DISTINCT artist_id, song_id FROM sings) g
JOIN (SELECT DISTINCT artist_id, name FROM artists) a ON a.artist_id = g.artist_id
JOIN songs s ON s.song_id = g.song_id
"""


def songs_by_album(spark: SparkSession, root: str) -> DataFrame:
    """Songs on every album, with the album's attributes."""
    t = Tables(spark, root)
    return catalog.songs_by_album(t["songs"], t["albums"], t["albums"].select("album_id"))


SONGS_BY_ALBUM_SQL = """
SELECT s.song_id, s.title, s.release_date, s.current_plays, a.album_id, a.name AS album_name, a.edition, a.release_year
FROM songs s JOIN albums a ON a.album_id = s.album_id
"""


def songs_by_artist_name(spark: SparkSession, root: str) -> DataFrame:
    """Songs by artist name: every artist name requested in upper case, matched ignoring case."""
    t = Tables(spark, root)
    names = t["artists"].select(F.upper("name").alias("name")).distinct()
    return catalog.songs_by_artist_name(t["artists"], t["sings"], t["songs"], names)


# Upper-casing follows the full Unicode mapping (as Spark and Python do), where a
# sharp s becomes "SS"; DuckDB's upper() maps it to a capital sharp s instead.
_UPPER_NAME = "replace(upper(name), 'ẞ', 'SS')"

SONGS_BY_ARTIST_NAME_SQL = f"""
WITH wanted AS (SELECT DISTINCT lower(rtrim({_UPPER_NAME}, ' ')) AS k FROM artists),
matched AS (SELECT DISTINCT artist_id FROM artists WHERE lower(rtrim(name, ' ')) IN (SELECT k FROM wanted))
SELECT g.artist_id, g.song_id, s.title, s.album_id, s.release_date
FROM (SELECT DISTINCT artist_id, song_id FROM sings) g
JOIN matched m ON m.artist_id = g.artist_id
JOIN songs s ON s.song_id = g.song_id
"""


def songs_by_album_name(spark: SparkSession, root: str) -> DataFrame:
    """Songs by album name: every album name requested in lower case, one row per singer."""
    t = Tables(spark, root)
    names = t["albums"].select(F.lower("name").alias("name")).distinct()
    return catalog.songs_by_album_name(t["albums"], t["songs"], t["sings"], names)


SONGS_BY_ALBUM_NAME_SQL = """
WITH wanted AS (SELECT DISTINCT lower(rtrim(lower(name), ' ')) AS k FROM albums),
matched AS (SELECT album_id, name FROM albums WHERE lower(rtrim(name, ' ')) IN (SELECT k FROM wanted))
SELECT m.album_id, m.name AS album_name, s.song_id, s.title, s.release_date, g.artist_id
FROM songs s JOIN matched m ON m.album_id = s.album_id
LEFT JOIN (SELECT DISTINCT artist_id, song_id FROM sings) g ON g.song_id = s.song_id
"""


def songs_by_artist_or_album(spark: SparkSession, root: str, label_id: str = "rl00000", release_year: int = 1999) -> DataFrame:
    """Songs whose main artist is named like an artist of one label, or whose album is named like an album of one year."""
    t = Tables(spark, root)
    artist_names = t["artists"].where(F.col("label_id") == label_id).select(F.upper("name").alias("name"))
    album_names = t["albums"].where(F.col("release_year") == release_year).select(F.lower("name").alias("name"))
    return catalog.songs_by_artist_or_album(t["artists"], t["albums"], t["songs"], t["sings"], artist_names, album_names)


SONGS_BY_ARTIST_OR_ALBUM_SQL = f"""
WITH artist_keys AS (SELECT DISTINCT lower(rtrim({_UPPER_NAME}, ' ')) AS k FROM artists WHERE label_id = 'rl00000'),
album_keys AS (SELECT DISTINCT lower(rtrim(lower(name), ' ')) AS k FROM albums WHERE release_year = 1999),
hit_artists AS (SELECT DISTINCT artist_id FROM artists WHERE lower(rtrim(name, ' ')) IN (SELECT k FROM artist_keys)),
hit_albums AS (SELECT DISTINCT album_id FROM albums WHERE lower(rtrim(name, ' ')) IN (SELECT k FROM album_keys))
SELECT s.song_id, s.title, s.album_id, s.release_date, g.artist_id
FROM songs s LEFT JOIN (SELECT DISTINCT artist_id, song_id FROM sings) g ON g.song_id = s.song_id
WHERE g.artist_id IN (SELECT artist_id FROM hit_artists) OR s.album_id IN (SELECT album_id FROM hit_albums)
"""


def episodes_by_podcast(spark: SparkSession, root: str) -> DataFrame:
    """Episodes of every hosted podcast, keeping hosted podcasts without episodes."""
    t = Tables(spark, root)
    return catalog.episodes_by_podcast(t["podcast_episodes"], t["runs"].select("podcast_id"), keep_empty=True)


EPISODES_BY_PODCAST_SQL = """
SELECT p.podcast_id, e.episode_id, e.title, e.release_date
FROM (SELECT DISTINCT podcast_id FROM runs) p LEFT JOIN podcast_episodes e ON e.podcast_id = p.podcast_id
"""


def episodes_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Episodes of the podcasts each host runs."""
    t = Tables(spark, root)
    return catalog.episodes_by_host(t["runs"], t["podcast_episodes"])


EPISODES_BY_HOST_SQL = """
SELECT r.host_id, r.podcast_id, e.episode_id, e.title
FROM runs r JOIN podcast_episodes e ON e.podcast_id = r.podcast_id
"""
