"""DuckDB reference queries over the input tables, giving each streaming job's expected output once it has caught up."""

from laurelbeat.functions.duckdb_sql import exact_mean
from laurelbeat.plans.etl.duckdb_sql import (
    CLEAN_AWARDS,
    TRACK_RECORDS,
    fill_track_defaults_sql,
    join_awards_sql,
)

_DISTINCT_UPDATES = "SELECT DISTINCT ON (update_id) * FROM track_updates"

STREAM_INGEST_TRACK_FILES = TRACK_RECORDS

STREAM_CLEAN_TRACKS = fill_track_defaults_sql("""
SELECT * EXCLUDE (received_at, observed_at) FROM track_updates
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY update_id) = 1
""")

STREAM_MERGE_AWARDS = join_awards_sql(
    f"SELECT update_id, track_id, artist_key, popularity FROM ({fill_track_defaults_sql(_DISTINCT_UPDATES)})",
    CLEAN_AWARDS,
)

STREAM_LATEST_POPULARITY = """
SELECT track_id, popularity, observed_at, update_id, max(popularity) OVER (PARTITION BY track_id) AS peak_popularity
FROM track_updates WHERE track_id IS NOT NULL AND popularity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY observed_at DESC NULLS LAST, update_id DESC) = 1
"""

STREAM_DAILY_GENRE_POPULARITY = f"""
SELECT make_timestamp(epoch_us(observed_at))::DATE AS observed_day, coalesce(track_genre, 'unknown') AS track_genre,
       count(*) AS updates, {exact_mean("popularity", 2)} AS avg_popularity
FROM ({_DISTINCT_UPDATES}) WHERE epoch_us(received_at) - epoch_us(observed_at) <= 86400000000 GROUP BY ALL
"""

STREAM_AWARD_TALLY = f"""
SELECT artist_key, count(*) AS award_entries, count(*) FILTER (winner) AS wins,
       min(year) FILTER (year > 0) AS first_year, max(year) FILTER (year > 0) AS last_year
FROM ({CLEAN_AWARDS}) GROUP BY artist_key
"""
