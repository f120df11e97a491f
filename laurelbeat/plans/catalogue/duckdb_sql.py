"""DuckDB reference queries defining the expected catalogue audits and rankings for a data directory's tables."""

from laurelbeat.functions.duckdb_sql import exact_mean, match_key
from laurelbeat.plans.etl.duckdb_sql import (
    CLEAN_AWARDS,
    MERGE_TRACKS_AWARDS,
    VALID_TRACK_ID_PREDICATE,
    fill_track_defaults_sql,
)

STATUS_REPORT_FROM_RAW = f"""
WITH graded AS (
    SELECT track_id, popularity, if(winner, 1, if(award_src_row IS NOT NULL, 2, 3)) AS grade
    FROM ({MERGE_TRACKS_AWARDS}) WHERE {VALID_TRACK_ID_PREDICATE}),
marked AS (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY grade) = 1 AS is_best FROM graded)
SELECT ['Winner', 'Nominated', 'No Award'][grade] AS award_status, {exact_mean("popularity", 2)} AS avg_popularity,
       count(*) AS rows_count, {exact_mean("if(is_best, popularity, NULL)", 2)} AS avg_track_popularity,
       count(*) FILTER (is_best) AS tracks
FROM marked GROUP BY grade
"""

JOIN_FANOUT_AUDIT = f"""
WITH merged AS ({MERGE_TRACKS_AWARDS})
SELECT artist_key, count(DISTINCT src_row) AS tracks, count(DISTINCT award_src_row) AS award_entries,
       count(*) AS merged_rows, merged_rows - tracks AS extra_rows,
       count(*) / (SELECT count(*) FROM merged) AS merged_share, artist_key IN ('', 'unknown artist') AS is_placeholder
FROM merged WHERE award_src_row IS NOT NULL GROUP BY artist_key
"""

AWARDED_WORK_MATCH = f"""
SELECT award_src_row, src_row AS track_src_row, track_id,
       if(nominated = {match_key("track_name")}, 'track', 'album') AS matched_on, award_year, winner
FROM (SELECT *, {match_key("nominee_name")} AS nominated FROM ({MERGE_TRACKS_AWARDS}))
WHERE nominated <> '' AND nominated IN ({match_key("track_name")}, {match_key("album_name")})
"""

DUPLICATE_CONFLICTS = """
SELECT track_id, count(*) AS listings, count(DISTINCT track_genre) AS genres,
       min(popularity) AS min_popularity, max(popularity) AS max_popularity,
       first(track_genre ORDER BY src_row) AS kept_genre, first(popularity ORDER BY src_row) AS kept_popularity,
       genres > 1 OR count(DISTINCT popularity) > 1 AS has_conflict
FROM tracks_raw WHERE track_id IS NOT NULL GROUP BY track_id HAVING listings > 1
"""

_DEDUPED_GENRE_LISTINGS = """
FROM tracks_raw WHERE track_id IS NOT NULL AND track_genre IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY track_id, track_genre ORDER BY src_row) = 1
"""

TOP_TRACKS_PER_GENRE = f"""
SELECT track_genre,
       (row_number() OVER (PARTITION BY track_genre ORDER BY popularity DESC, track_id))::INTEGER AS position,
       track_id, track_name, artist_key, popularity,
       artist_key IN (SELECT artist_key FROM ({CLEAN_AWARDS}) WHERE winner) AS artist_has_won
FROM ({fill_track_defaults_sql(_DEDUPED_GENRE_LISTINGS)}) WHERE popularity IS NOT NULL QUALIFY position <= 10
"""

GENRE_OVERLAP = f"""
WITH listed AS (SELECT track_id, track_genre, count(*) OVER (PARTITION BY track_genre) AS n FROM ({_DEDUPED_GENRE_LISTINGS}))
SELECT a.track_genre AS genre_a, b.track_genre AS genre_b, count(*) AS shared_tracks, a.n AS tracks_a, b.n AS tracks_b,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM listed a JOIN listed b ON a.track_id = b.track_id AND a.track_genre < b.track_genre
GROUP BY genre_a, genre_b, tracks_a, tracks_b
"""

TRACK_POPULARITY_HISTORY = """
WITH kept AS (
    FROM track_updates WHERE track_id IS NOT NULL AND observed_at IS NOT NULL AND popularity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id, observed_at ORDER BY update_id DESC) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY observed_at)
              - row_number() OVER (PARTITION BY track_id, popularity ORDER BY observed_at) AS run
    FROM kept)
SELECT track_id, min(observed_at) AS valid_from,
       lead(min(observed_at)) OVER (PARTITION BY track_id ORDER BY min(observed_at)) AS valid_to,
       popularity, count(*) AS readings
FROM runs GROUP BY track_id, popularity, run
"""
