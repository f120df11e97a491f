"""DuckDB reference queries that define the expected profiling results for a data directory's tables."""

from laurelbeat.functions.duckdb_sql import (
    finite,
    loose_key,
    round_measure,
    parse_integer,
    nan_to_null,
)
from laurelbeat.plans.reports.duckdb_sql import box_plot_stats_sql
from laurelbeat.schemas import AWARDS_RAW, FEATURES, TRACKS_RAW

_LISTING = "src_row, track_id, track_name, artists, track_genre"
_LEAD = "split_part(artists, ';', 1)"
_TRACK_KEYS = f"SELECT DISTINCT {loose_key(_LEAD)} AS artist_key FROM tracks_raw"
_AWARD_KEYS = f"SELECT DISTINCT {loose_key('artist')} AS artist_key FROM awards_raw"


def _top_values_sql(table: str, column: str) -> str:
    return f"""
    SELECT {column}, count(*) AS row_count FROM {table} WHERE {column} IS NOT NULL
    GROUP BY ALL ORDER BY row_count DESC, {column} LIMIT 15
    """


def _column_profile_sql(
    table: str, column_count: int, position: int, name: str, data_type: str
) -> str:
    value = nan_to_null(name) if data_type == "double" else name
    return f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
           {column_count} AS column_count, count(*) AS row_count, count({value}) AS non_null_count,
           row_count - non_null_count AS null_count, null_count > 0 AS has_nulls
    FROM {table}
    """


def _summary_stats_sql(name: str) -> str:
    return f"""
    SELECT '{name}' AS column_name, count(v) AS value_count, {round_measure("avg(v)")} AS mean,
           {round_measure("stddev_samp(v)")} AS std, {round_measure("min(v)")} AS min_value,
           {round_measure("quantile_cont(v, 0.25)")} AS q1, {round_measure("quantile_cont(v, 0.5)")} AS median,
           {round_measure("quantile_cont(v, 0.75)")} AS q3, {round_measure("max(v)")} AS max_value
    FROM (SELECT {finite(name)} AS v FROM tracks_raw)
    """


COLUMN_OVERVIEW = "UNION ALL".join(
    _column_profile_sql(
        table, len(schema) - 1, position, field.name, field.dataType.simpleString()
    )
    for table, schema in (("tracks_raw", TRACKS_RAW), ("awards_raw", AWARDS_RAW))
    for position, field in enumerate(schema.fields[1:], 1)
)

NULL_COUNTS = f"SELECT table_name, column_name, null_count FROM ({COLUMN_OVERVIEW}) WHERE null_count > 0"

NUMERIC_SUMMARY = "UNION ALL".join(
    map(_summary_stats_sql, ("popularity", "duration_ms", "time_signature", *FEATURES))
)

DUPLICATE_SUMMARY = """
SELECT count(*) AS track_rows, count(DISTINCT track_id) AS distinct_track_ids,
       track_rows - distinct_track_ids AS duplicate_rows
FROM tracks_raw
"""

ZERO_SHARE = """
SELECT count(*) FILTER (popularity = 0) AS zero_popularity_rows,
       zero_popularity_rows / nullif(count(*), 0) AS zero_popularity_share
FROM tracks_raw
"""

COLLABORATION_SHARE = """
SELECT count(*) FILTER (contains(artists, ';')) AS collaboration_rows,
       collaboration_rows / nullif(count(*), 0) AS collaboration_share
FROM tracks_raw
"""

AWARDS_OVERVIEW = f"""
SELECT count(*) AS award_rows, min(y) AS first_year, max(y) AS last_year, count(DISTINCT y) AS distinct_years,
       count(DISTINCT artist) AS distinct_award_artists, count(DISTINCT category) AS distinct_categories
FROM (SELECT *, {parse_integer("year")} AS y FROM awards_raw)
"""

PROFILE_RAW_INPUTS = f"""
SELECT * FROM ({DUPLICATE_SUMMARY})
POSITIONAL JOIN (SELECT count(DISTINCT track_genre) AS distinct_genres FROM tracks_raw)
POSITIONAL JOIN ({ZERO_SHARE}) POSITIONAL JOIN ({COLLABORATION_SHARE}) POSITIONAL JOIN ({AWARDS_OVERVIEW})
"""

DUPLICATE_TRACK_ROWS = f"SELECT {_LISTING} FROM tracks_raw QUALIFY count(*) OVER (PARTITION BY track_id) > 1"

DUPLICATE_EXAMPLE = f"""
SELECT {_LISTING} FROM tracks_raw
WHERE track_id = (SELECT track_id FROM ({DUPLICATE_TRACK_ROWS}) WHERE track_id IS NOT NULL ORDER BY src_row LIMIT 1)
"""

COLLABORATION_EXAMPLES = """
SELECT src_row, track_name, artists FROM tracks_raw WHERE contains(artists, ';') ORDER BY src_row LIMIT 5
"""

POPULARITY_HISTOGRAM = """
WITH doubled AS (SELECT 2 * popularity::BIGINT AS v FROM tracks_raw WHERE popularity IS NOT NULL),
bins AS (
    SELECT min(v) - (min(v) = max(v))::INTEGER AS lo, max(v) + (min(v) = max(v))::INTEGER AS hi,
           unnest(range(1, 51))::INTEGER AS bin
    FROM doubled HAVING count(*) > 0)
SELECT bin, lo / 2 + (bin - 1) * (hi - lo) / 100 AS lower_edge, lo / 2 + bin * (hi - lo) / 100 AS upper_edge,
       count(v) AS row_count
FROM bins LEFT JOIN doubled ON 50 * (v - lo) >= (bin - 1) * (hi - lo) AND (50 * (v - lo) < bin * (hi - lo) OR bin = 50)
GROUP BY ALL
"""

POPULARITY_BOX = f"""
SELECT coalesce(max(value_count), 0) AS value_count, max(q1) AS q1, max(median) AS median, max(q3) AS q3,
       max(whisker_low) AS whisker_low, max(whisker_high) AS whisker_high, coalesce(max(outliers), 0) AS outliers
FROM ({box_plot_stats_sql("SELECT 'all' AS status, popularity FROM tracks_raw WHERE popularity IS NOT NULL")})
"""

TOP_GENRES = f"""
SELECT *, (SELECT count(DISTINCT track_genre) FROM tracks_raw) AS distinct_genres
FROM ({_top_values_sql("tracks_raw", "track_genre")})
"""

GENRE_POPULARITY = """
SELECT track_genre, avg(popularity) AS avg_popularity FROM tracks_raw WHERE track_genre IS NOT NULL
GROUP BY ALL ORDER BY avg_popularity DESC NULLS LAST, track_genre LIMIT 15
"""

_CORRELATED = ["popularity", *FEATURES]

CORRELATION_MATRIX = f"""
WITH cells AS (
    SELECT src_row, unnest({_CORRELATED}) AS name, unnest([{", ".join(map(finite, _CORRELATED))}]) AS v
    FROM tracks_raw),
found AS (
    SELECT a.name AS col_a, b.name AS col_b,
           CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
    FROM cells a JOIN cells b USING (src_row) WHERE a.v IS NOT NULL AND b.v IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT col_a, unnest({_CORRELATED}) AS col_b FROM (SELECT unnest({_CORRELATED}) AS col_a))
LEFT JOIN found USING (col_a, col_b)
"""

CORRELATION_RANKING = f"""
SELECT col_b AS feature, correlation,
       (row_number() OVER (ORDER BY correlation DESC NULLS LAST, col_b))::INTEGER AS position
FROM ({CORRELATION_MATRIX}) WHERE col_a = 'popularity' AND col_b <> 'popularity'
"""

AWARD_EXAMPLES = "SELECT * FROM awards_raw ORDER BY src_row LIMIT 3"

WINNER_DISTRIBUTION = (
    "SELECT winner, count(*) AS row_count FROM awards_raw GROUP BY ALL"
)

AWARDS_PER_YEAR = f"""
SELECT y AS year, count(*) AS row_count FROM (SELECT {parse_integer("year")} AS y FROM awards_raw)
WHERE y IS NOT NULL GROUP BY ALL ORDER BY year
"""

TOP_RAW_CATEGORIES = _top_values_sql("awards_raw", "category")

TOP_AWARDED_ARTISTS = _top_values_sql("awards_raw", "artist")

KEY_OVERLAP = f"""
SELECT count(t.artist_key) AS track_keys, count(a.artist_key) AS award_keys,
       count(*) FILTER (t.artist_key = a.artist_key) AS shared_keys, award_keys - shared_keys AS award_only_keys,
       shared_keys / nullif(award_keys, 0) AS match_rate
FROM ({_TRACK_KEYS}) t FULL JOIN ({_AWARD_KEYS}) a ON t.artist_key = a.artist_key
"""

SHARED_ARTIST_KEYS = f"SELECT * FROM ({_AWARD_KEYS} INTERSECT {_TRACK_KEYS}) ORDER BY artist_key LIMIT 20"

UNMATCHED_AWARD_KEYS = f"""
SELECT artist_key, count(*) OVER () AS unmatched_total FROM ({_AWARD_KEYS} EXCEPT {_TRACK_KEYS})
ORDER BY artist_key LIMIT 10
"""
