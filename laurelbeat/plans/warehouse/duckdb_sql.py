"""DuckDB reference queries that compute the expected output of the warehouse jobs from a data directory's tables."""

from laurelbeat.functions.duckdb_sql import match_key, nan_to_null
from laurelbeat.plans.etl.duckdb_sql import (
    CLEAN_AWARDS,
    CLEAN_TRACKS,
    MERGE_TRACKS_AWARDS,
    VALID_TRACK_ID_PREDICATE,
    fill_track_defaults_sql,
    join_awards_sql,
)
from laurelbeat.plans.reports.duckdb_sql import SQL_REPORT_PACK
from laurelbeat.schemas import DIM_TRACK, FEATURES
from laurelbeat.sources.tables import WAREHOUSE_SNAPSHOT_TABLES

_VALID_MERGED_ROWS = f"FROM ({MERGE_TRACKS_AWARDS}) WHERE {VALID_TRACK_ID_PREDICATE}"
_ARTIST_NAME = "coalesce(nullif(artist_primary, ''), 'Unknown Artist')"
_AWARD_KEY = "category, ceremony_title, nominee_name"


def _track_dimension_sql(tracks_sql: str) -> str:
    return f"""
    SELECT track_id, track_name, album_name, track_genre AS genre, coalesce(explicit = 'True', false) AS explicit,
           duration_ms, {", ".join(FEATURES)}
    FROM ({tracks_sql}) WHERE {VALID_TRACK_ID_PREDICATE}
    """


def _column_diff_sql(column: str) -> str:
    before, after = (
        nan_to_null(f"{alias}.{column}") if column in FEATURES else f"{alias}.{column}"
        for alias in "on"
    )
    return f"CASE WHEN {before} IS DISTINCT FROM {after} THEN '{column}' END"


_CHANGED_COLUMNS = (
    f"concat_ws(',', {', '.join(map(_column_diff_sql, sorted(DIM_TRACK.names[1:])))})"
)

BUILD_DIM_ARTIST = f"""
SELECT row_number() OVER (ORDER BY artist_name) AS artist_id, artist_name
FROM (SELECT DISTINCT {_ARTIST_NAME} AS artist_name FROM ({CLEAN_TRACKS}) WHERE {VALID_TRACK_ID_PREDICATE})
"""

BUILD_DIM_TRACK = _track_dimension_sql(CLEAN_TRACKS)

BUILD_DIM_TIME = f"""
SELECT row_number() OVER (ORDER BY year) AS time_id, year
FROM (SELECT DISTINCT award_year AS year {_VALID_MERGED_ROWS} AND award_year > 0)
"""

BUILD_DIM_AWARD = f"""
SELECT row_number() OVER (ORDER BY {_AWARD_KEY}) AS award_id, *
FROM (SELECT DISTINCT award_category AS category, ceremony_title, nominee_name
      {_VALID_MERGED_ROWS} AND award_src_row IS NOT NULL)
"""

BUILD_FACT_MUSIC = f"""
SELECT row_number() OVER (ORDER BY src_row, award_src_row) AS fact_id, artist_id, track_id, time_id, award_id,
       popularity, winner AS is_winner, award_id IS NOT NULL AS is_nominated
FROM (SELECT *, {_ARTIST_NAME} AS artist_name, award_year AS year, award_category AS category {_VALID_MERGED_ROWS})
JOIN ({BUILD_DIM_ARTIST}) USING (artist_name)
LEFT JOIN ({BUILD_DIM_TIME}) USING (year)
LEFT JOIN ({BUILD_DIM_AWARD}) USING ({_AWARD_KEY})
"""

LOAD_STAR_SCHEMA = f"""
SELECT 'dim_artist' AS table_name, count(*) AS row_count FROM ({BUILD_DIM_ARTIST})
UNION ALL SELECT 'dim_track', count(*) FROM ({BUILD_DIM_TRACK})
UNION ALL SELECT 'dim_time', count(*) FROM ({BUILD_DIM_TIME})
UNION ALL SELECT 'dim_award', count(*) FROM ({BUILD_DIM_AWARD})
UNION ALL SELECT 'fact_music', count(*) {_VALID_MERGED_ROWS}
UNION ALL SELECT 'quarantine', count(*) FROM ({MERGE_TRACKS_AWARDS}) WHERE NOT {VALID_TRACK_ID_PREDICATE}
"""

STRICT_STAR_RELOAD = f"""
WITH stored(table_name, rows_before) AS (
    SELECT 'dim_artist', count(*) FROM wh_artist UNION ALL SELECT 'dim_track', count(*) FROM wh_track
    UNION ALL SELECT 'dim_time', count(*) FROM wh_time UNION ALL SELECT 'dim_award', count(*) FROM wh_award
    UNION ALL SELECT 'fact_music', count(*) FROM wh_fact),
checked AS (SELECT *, (SELECT count(*) FROM ({CLEAN_TRACKS}) WHERE NOT {VALID_TRACK_ID_PREDICATE}) AS bad_track_ids FROM stored)
SELECT table_name, rows_before, CASE WHEN bad_track_ids = 0 THEN row_count ELSE rows_before END AS rows_after,
       bad_track_ids, bad_track_ids = 0 AS loaded
FROM checked JOIN ({LOAD_STAR_SCHEMA}) USING (table_name)
"""

_DUPLICATE_PREDICATE = (
    "{column} IN (SELECT {column} FROM {table} GROUP BY ALL HAVING count(*) > 1)"
)
_VIOLATION_PREDICATES = {
    "primary_key": "{column} IS NULL OR " + _DUPLICATE_PREDICATE,
    "unique": _DUPLICATE_PREDICATE,
    "not_null": "{column} IS NULL",
    "max_length": "length({column}) > 100",
    "foreign_key": "{column} IS NOT NULL AND NOT EXISTS (FROM {dimension} d WHERE d.{column} = {table}.{column})",
}
_CONSTRAINT_COLUMNS = {
    "primary_key": "wh_artist.artist_id wh_track.track_id wh_time.time_id wh_award.award_id wh_fact.fact_id",
    "unique": "wh_artist.artist_name wh_time.year",
    "not_null": "wh_artist.artist_name wh_time.year wh_award.category",
    "max_length": "wh_track.track_id wh_fact.track_id",
    "foreign_key": "wh_fact.artist_id wh_fact.track_id wh_fact.time_id wh_fact.award_id",
}


def _violation_count_sql(rule: str, table: str, column: str) -> str:
    predicate = _VIOLATION_PREDICATES[rule].format(
        table=table, column=column, dimension="wh_" + column.removesuffix("_id")
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) AS violations
    FROM {table} WHERE {predicate}
    """


CHECK_STAR_CONSTRAINTS = "UNION ALL".join(
    _violation_count_sql(rule, *column.split("."))
    for rule, columns in _CONSTRAINT_COLUMNS.items()
    for column in columns.split()
)

RELOAD_CHANGE_REPORT = f"""
SELECT coalesce(o.track_id, n.track_id) AS track_id,
       CASE WHEN o.track_id IS NULL THEN 'added' WHEN n.track_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN o.track_id = n.track_id THEN {_CHANGED_COLUMNS} END AS changed_columns
FROM wh_track o FULL JOIN ({BUILD_DIM_TRACK}) n ON o.track_id = n.track_id
WHERE changed_columns IS DISTINCT FROM ''
"""

_LATEST_UPDATES = """
FROM track_updates
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY observed_at DESC NULLS LAST, update_id DESC) = 1
"""

UPSERT_DIM_TRACK = f"""
WITH readings AS ({_track_dimension_sql(fill_track_defaults_sql(_LATEST_UPDATES))})
SELECT n.*, CASE WHEN o.track_id IS NULL THEN 'inserted' WHEN {_CHANGED_COLUMNS} <> '' THEN 'updated'
                 ELSE 'unchanged' END AS action
FROM readings n LEFT JOIN wh_track o ON o.track_id = n.track_id
UNION ALL SELECT *, 'unchanged' FROM wh_track ANTI JOIN readings USING (track_id)
"""

EXTEND_DIM_ARTIST = f"""
SELECT *, false AS is_new FROM wh_artist
UNION ALL
SELECT (SELECT coalesce(max(artist_id), 0) FROM wh_artist) + row_number() OVER (ORDER BY artist_name), artist_name, true
FROM ({BUILD_DIM_ARTIST}) ANTI JOIN wh_artist USING (artist_name)
"""

APPEND_DIM_AWARD = f"""
SELECT *, false AS is_new FROM wh_award
UNION ALL
SELECT (SELECT coalesce(max(award_id), 0) FROM wh_award) + row_number() OVER (ORDER BY {_AWARD_KEY}), {_AWARD_KEY}, true
FROM ({BUILD_DIM_AWARD}) ANTI JOIN wh_award USING ({_AWARD_KEY})
"""

BACKFILL_AWARD_FACTS = f"""
WITH new_awards AS (
    FROM (SELECT *, title AS ceremony_title, nominee AS nominee_name FROM ({CLEAN_AWARDS}))
    ANTI JOIN wh_award USING ({_AWARD_KEY})),
loaded AS (
    SELECT artist_id, track_id, popularity, {match_key("artist_name")} AS artist_key
    FROM wh_fact JOIN wh_artist USING (artist_id)
    WHERE track_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id, track_id ORDER BY fact_id) = 1),
added AS (
    SELECT NULL::BIGINT AS old_fact_id, artist_id, track_id, popularity, CASE WHEN year > 0 THEN year END AS year,
           {_AWARD_KEY}, winner AS is_winner, true AS is_nominated
    FROM loaded JOIN new_awards USING (artist_key))
SELECT * FROM added
UNION ALL
SELECT fact_id, artist_id, track_id, popularity, year, {_AWARD_KEY}, is_winner, is_nominated
FROM wh_fact f LEFT JOIN wh_time USING (time_id) LEFT JOIN wh_award USING (award_id)
WHERE f.award_id IS NOT NULL OR NOT EXISTS (FROM added a WHERE a.artist_id = f.artist_id AND a.track_id = f.track_id)
"""

INCREMENTAL_STAR_LOAD = f"""
WITH taken AS (FROM ({fill_track_defaults_sql(_LATEST_UPDATES)}) WHERE {VALID_TRACK_ID_PREDICATE})
SELECT NULL::BIGINT AS old_fact_id, track_id, {_ARTIST_NAME} AS artist_name, track_genre AS genre,
       CASE WHEN award_year > 0 THEN award_year END AS year, award_category AS category, ceremony_title, nominee_name,
       popularity, winner AS is_winner, award_src_row IS NOT NULL AS is_nominated
FROM ({join_awards_sql("FROM taken", CLEAN_AWARDS)})
UNION ALL
SELECT fact_id, track_id, artist_name, genre, year, {_AWARD_KEY}, popularity, is_winner, is_nominated
FROM (FROM wh_fact ANTI JOIN taken USING (track_id))
LEFT JOIN wh_artist USING (artist_id) LEFT JOIN wh_track USING (track_id)
LEFT JOIN wh_time USING (time_id) LEFT JOIN wh_award USING (award_id)
"""


def _valid_rows_cte(table: str) -> str:
    """Build CTEs that filter out constraint violations. Foreign keys are checked against valid dimension rows only."""
    violation_predicate = " OR ".join(
        f"({_VIOLATION_PREDICATES[rule].format(table=f'all_{table}', column=column, dimension='wh_' + column[:-3])})"
        for rule, columns in _CONSTRAINT_COLUMNS.items()
        for constraint_table, column in (name.split(".") for name in columns.split())
        if constraint_table == table
    )
    return f"all_{table} AS (FROM {table}), {table} AS (FROM all_{table} WHERE ({violation_predicate}) IS NOT TRUE)"


_ROW_COUNTS = "".join(f"""
    UNION ALL SELECT 'row_counts', {position}, '{name}', 'stored', count(*) FROM {table}
    UNION ALL SELECT 'row_counts', {position}, '{name}', 'quarantined', (SELECT count(*) FROM all_{table}) - count(*)
              FROM {table}
    """ for position, (name, table) in enumerate(WAREHOUSE_SNAPSHOT_TABLES.items(), 1))

WAREHOUSE_DATABASE_COPY = f"""
WITH {", ".join(map(_valid_rows_cte, WAREHOUSE_SNAPSHOT_TABLES.values()))}
FROM ({SQL_REPORT_PACK}) {_ROW_COUNTS}
"""
