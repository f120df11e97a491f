"""DuckDB reference queries for the artist jobs, run against the tables in a data directory."""

from laurelbeat.functions.duckdb_sql import exact_mean, match_key, strip_whitespace
from laurelbeat.plans.etl.duckdb_sql import CLEAN_AWARDS, CLEAN_TRACKS

TRACK_ARTIST_BRIDGE = f"""
SELECT track_id, {match_key("piece")} AS artist_key, {strip_whitespace("piece")} AS artist_name, credit_order,
       credit_order = 1 AS is_lead
FROM (SELECT track_id, unnest(string_split(artists, ';')) AS piece,
             generate_subscripts(string_split(artists, ';'), 1)::INTEGER AS credit_order
      FROM ({CLEAN_TRACKS}) WHERE track_id IS NOT NULL)
WHERE artist_key NOT IN ('', 'unknown artist')
QUALIFY row_number() OVER (PARTITION BY track_id, artist_key ORDER BY credit_order) = 1
"""

_RATED_CREDITS = f"""
FROM ({TRACK_ARTIST_BRIDGE}) JOIN (SELECT track_id, popularity FROM ({CLEAN_TRACKS})) USING (track_id)
"""

ARTIST_SCORECARD = f"""
SELECT t.*, coalesce(award_entries, 0) AS award_entries, coalesce(wins, 0) AS wins, last_win_year
FROM (SELECT artist_key, count(*) FILTER (is_lead) AS lead_tracks, count(*) FILTER (NOT is_lead) AS guest_tracks,
             {exact_mean("popularity", 2)} AS avg_popularity,
             first(track_id ORDER BY popularity DESC NULLS LAST, track_id) AS top_track_id
      {_RATED_CREDITS} GROUP BY artist_key) t
LEFT JOIN (SELECT artist_key, count(*) AS award_entries, count(*) FILTER (winner) AS wins,
                  max(year) FILTER (winner AND year > 0) AS last_win_year
           FROM ({CLEAN_AWARDS}) GROUP BY artist_key) USING (artist_key)
"""

COLLABORATION_PAIRS = f"""
WITH credits AS ({_RATED_CREDITS})
SELECT a.artist_key AS artist_a, b.artist_key AS artist_b, count(*) AS shared_tracks,
       {exact_mean("a.popularity", 2)} AS avg_popularity
FROM credits a JOIN credits b ON a.track_id = b.track_id AND a.artist_key < b.artist_key GROUP BY ALL
"""
