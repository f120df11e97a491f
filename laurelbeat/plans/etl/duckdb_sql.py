"""DuckDB reference queries defining the expected ingest, cleaning and merge results for a data directory's tables."""

from laurelbeat.functions.duckdb_sql import (
    DECIMAL_PATTERN,
    parse_double,
    parse_boolean,
    match_key,
    strip_whitespace,
    parse_integer,
    nan_to_null,
)
from laurelbeat.functions.parsing import MISSING_TOKENS
from laurelbeat.schemas import (
    AWARD_ENTRY_COLUMNS,
    AWARD_FILE_FIELDS,
    FEATURES,
    REQUIRED_TRACK_FIELDS,
    TRACK_FILE_FIELDS,
)

VALID_TRACK_ID_PREDICATE = "coalesce(length(track_id) <= 100, false)"

_FIELDS = """list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda v: CASE WHEN v[1] = '"' THEN replace(v[2:-2], '""', '"') ELSE v END)"""
_VALUES = f"list_transform(fields, lambda v: CASE WHEN v <> '' AND v NOT IN {MISSING_TOKENS} THEN v END)"


def valid_records_sql(table: str, field_count: int) -> str:
    return rf"""
    SELECT file_name, line_id, {_VALUES} AS f
    FROM (SELECT *, {_FIELDS} AS fields FROM {table} QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name))
    WHERE len(fields) <= {field_count} AND NOT regexp_full_match(line, '[ \t]*')
    """


def _records_by_header_sql(
    table: str, known_fields: tuple[str, ...], required_fields: tuple[str, ...]
) -> str:
    return rf"""
    WITH filled AS (
        SELECT file_name, line_id, {_FIELDS} AS fields
        FROM (SELECT * REPLACE (CASE WHEN line_id = min(line_id) OVER (PARTITION BY file_name)
                                     THEN ltrim(line, chr(65279)) ELSE line END AS line) FROM {table})
        WHERE NOT regexp_full_match(line, '[ \t]*')),
    headers AS (
        SELECT file_name, line_id AS header_id,
               list_transform(fields, lambda name, place: concat_ws(
                   '.', name, nullif(len(list_filter(fields[:place], lambda v: v = name)) - 1, 0))) AS names,
               fields AS given_names
        FROM filled QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name))
    SELECT row_number() OVER (ORDER BY file_name, line_id) AS src_row,
           list_transform({list(known_fields)}, lambda name: cells[list_position(names, name)]) AS f,
           (SELECT string_agg(name || '=' || cell, '|' ORDER BY name)
            FROM (SELECT unnest(names) AS name, unnest(given_names) AS given, unnest(cells) AS cell)
            WHERE given <> '' AND name NOT IN {known_fields}) AS extra_fields
    FROM (SELECT *, {_VALUES} AS cells FROM filled) JOIN headers USING (file_name)
    WHERE line_id > header_id AND len(fields) <= len(names) AND list_has_all(names, {list(required_fields)})
    """


def fill_track_defaults_sql(listings_sql: str) -> str:
    """Build SQL that fills missing names with placeholders, converts NaN to null, and adds the lead artist."""
    features = ", ".join(f"{nan_to_null(name)} AS {name}" for name in FEATURES)
    return f"""
    SELECT *, {strip_whitespace("split_part(artists, ';', 1)")} AS artist_primary, {match_key("artist_primary")} AS artist_key
    FROM (
        SELECT * REPLACE (coalesce(artists, 'Unknown Artist') AS artists,
                          coalesce(album_name, 'Unknown Album') AS album_name,
                          coalesce(track_name, 'Unknown Track') AS track_name,
                          coalesce(track_genre, 'unknown') AS track_genre, {features})
        FROM ({listings_sql}))
    """


def _clean_tracks_sql(listings_sql: str) -> str:
    return fill_track_defaults_sql(
        f"FROM ({listings_sql}) QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY src_row) = 1"
    )


def _clean_awards_sql(entries_sql: str) -> str:
    return f"""
    SELECT *, {match_key("artist")} AS artist_key
    FROM (
        SELECT min(src_row) AS src_row, coalesce({parse_integer("e.year")}, 0) AS year,
               coalesce(e.title, 'Unknown Ceremony') AS title, coalesce(e.category, 'Unknown Category') AS category,
               coalesce(e.nominee, 'Unknown Nominee') AS nominee,
               coalesce(e.artist, e.nominee, 'Unknown Artist') AS artist,
               workers, img, coalesce(e.winner, false) AS winner
        FROM ({entries_sql}) e
        GROUP BY e.year, e.title, e.category, e.nominee, e.artist, e.workers, e.img, e.winner)
    """


def join_awards_sql(tracks_sql: str, awards_sql: str) -> str:
    """Build SQL that left-joins clean tracks to clean awards on the lead artist's key."""
    return f"""
    SELECT t.*, a.src_row AS award_src_row, coalesce(a.year, 0) AS award_year, a.category AS award_category,
           a.title AS ceremony_title, a.nominee AS nominee_name, coalesce(a.winner, false) AS winner
    FROM ({tracks_sql}) t LEFT JOIN ({awards_sql}) a ON a.artist_key = t.artist_key
    """


_TRACK_PROJECTION = f"""
f[2] AS track_id, f[3] AS artists, f[4] AS album_name, f[5] AS track_name,
{parse_integer("f[6]")} AS popularity, {parse_integer("f[7]")} AS duration_ms, f[8] AS explicit,
{", ".join(f"{parse_double(f'f[{position}]')} AS {name}" for position, name in enumerate(FEATURES, 9))},
{parse_integer("f[18]")} AS time_signature, f[19] AS track_genre
"""

_AWARD_PROJECTION = f"""
f[1] AS year, f[2] AS title, f[4] AS category, f[5] AS nominee, f[6] AS artist, f[7] AS workers, f[8] AS img,
{parse_boolean("f[9]")} AS winner
"""

TRACK_RECORDS = f"""
SELECT file_name, {parse_integer("f[1]", "BIGINT")} AS src_row, {_TRACK_PROJECTION} FROM ({valid_records_sql("track_csv", 19)})
"""

INGEST_TRACK_FILES = f"SELECT * EXCLUDE (file_name) FROM ({TRACK_RECORDS})"

INGEST_AWARD_FILES = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS record_no, {_AWARD_PROJECTION}
FROM ({valid_records_sql("award_csv", 9)})
"""

INFER_CSV_COLUMN_TYPES = rf"""
WITH records AS (
    SELECT 'tracks' AS source, f FROM ({valid_records_sql("track_csv", 19)})
    UNION ALL SELECT 'awards', f FROM ({valid_records_sql("award_csv", 9)})),
positions AS (
    SELECT 'tracks' AS source, unnest(range(1, 20))::INTEGER AS position
    UNION ALL SELECT 'awards', unnest(range(1, 10))::INTEGER),
kinds AS (
    SELECT source, position, f[position] AS v,
           CASE WHEN f IS NULL THEN NULL
                WHEN v IS NULL THEN 'missing'
                WHEN regexp_full_match(v, ' *[+-]?\d+ *') AND try_cast(v AS BIGINT) IS NOT NULL THEN 'integer'
                WHEN regexp_full_match(v, {DECIMAL_PATTERN}) THEN 'decimal'
                WHEN lower(v) IN ('true', 'false') THEN 'boolean'
                ELSE 'text' END AS kind
    FROM positions LEFT JOIN records USING (source))
SELECT source, position,
       CASE WHEN bool_and(nullif(kind, 'missing') = 'integer') THEN 'bigint'
            WHEN bool_and(nullif(kind, 'missing') IN ('integer', 'decimal')) THEN 'double'
            WHEN bool_and(nullif(kind, 'missing') = 'boolean') THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (kind = 'missing') AS missing_values, count(*) FILTER (kind = 'integer') AS integer_values,
       count(*) FILTER (kind = 'decimal') AS decimal_values, count(*) FILTER (kind = 'boolean') AS boolean_values,
       count(*) FILTER (kind = 'text') AS text_values
FROM kinds GROUP BY source, position
"""

_AWARD_ENTRIES = f"SELECT * EXCLUDE (published_at) REPLACE ({parse_boolean('winner')} AS winner) FROM awards_raw"

AWARDS_SOURCE_TABLE_RELOAD = f"SELECT * EXCLUDE (src_row) FROM ({_AWARD_ENTRIES})"

CLEAN_TRACKS = _clean_tracks_sql("FROM tracks_raw")

CLEAN_AWARDS = _clean_awards_sql(_AWARD_ENTRIES)

MERGE_TRACKS_AWARDS = join_awards_sql(CLEAN_TRACKS, CLEAN_AWARDS)

_EXPORT_STRING_COLUMNS = (
    "track_id artists album_name track_name explicit track_genre artist_primary artist_key "
    "award_category ceremony_title nominee_name"
).split()

EXPORT_MERGED_CSV = f"""
SELECT * EXCLUDE (src_row, award_src_row)
         REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _EXPORT_STRING_COLUMNS)})
FROM ({MERGE_TRACKS_AWARDS})
"""

_MIXED_TRACKS = _records_by_header_sql(
    "track_csv_mixed", TRACK_FILE_FIELDS, REQUIRED_TRACK_FIELDS
)
_MIXED_AWARDS = _records_by_header_sql(
    "award_csv_mixed", AWARD_FILE_FIELDS, AWARD_ENTRY_COLUMNS
)

INGEST_BY_HEADER = f"""
WITH tracks AS ({_clean_tracks_sql(f"SELECT src_row, {_TRACK_PROJECTION}, extra_fields FROM ({_MIXED_TRACKS})")}),
awards AS ({_clean_awards_sql(f"SELECT src_row, {_AWARD_PROJECTION} FROM ({_MIXED_AWARDS})")})
SELECT * EXCLUDE (src_row, award_src_row, extra_fields)
         REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _EXPORT_STRING_COLUMNS)}), extra_fields
FROM ({join_awards_sql("FROM tracks", "FROM awards")})
"""

RECONCILE_SOURCE_ROWS = f"""
WITH merged AS ({MERGE_TRACKS_AWARDS}),
raw AS (
    SELECT 'tracks' AS source, src_row, min(src_row) OVER (PARTITION BY track_id) AS kept_src_row FROM tracks_raw
    UNION ALL
    SELECT 'awards', src_row, min(src_row) OVER (PARTITION BY {", ".join(AWARD_ENTRY_COLUMNS)}) FROM ({_AWARD_ENTRIES})),
made AS (
    SELECT 'tracks' AS source, src_row, {VALID_TRACK_ID_PREDICATE} AS is_fact FROM merged
    UNION ALL SELECT 'awards', award_src_row, {VALID_TRACK_ID_PREDICATE} FROM merged)
SELECT source, src_row, kept_src_row,
       CASE WHEN src_row <> kept_src_row THEN 'duplicate' WHEN count(is_fact) = 0 THEN 'unmatched'
            WHEN NOT bool_or(is_fact) THEN 'quarantined' ELSE 'loaded' END AS outcome,
       count(is_fact) AS merged_rows, count(*) FILTER (is_fact) AS fact_rows
FROM raw LEFT JOIN made USING (source, src_row) GROUP BY source, src_row, kept_src_row
"""

ETL_FULL_RUN = f"""
WITH tracks_extracted AS ({INGEST_TRACK_FILES}),
awards_extracted AS (
    SELECT *, row_number() OVER (ORDER BY file_name, record_no) AS src_row FROM ({INGEST_AWARD_FILES})),
tracks_clean AS ({_clean_tracks_sql("FROM tracks_extracted")}),
awards_clean AS ({_clean_awards_sql("FROM awards_extracted")}),
merged AS ({join_awards_sql("FROM tracks_clean", "FROM awards_clean")}),
facts AS (FROM merged WHERE {VALID_TRACK_ID_PREDICATE})
SELECT 'tracks_extracted' AS stage, count(*) AS row_count FROM tracks_extracted
UNION ALL SELECT 'awards_extracted', count(*) FROM awards_extracted
UNION ALL SELECT 'tracks_clean', count(*) FROM tracks_clean
UNION ALL SELECT 'awards_clean', count(*) FROM awards_clean
UNION ALL SELECT 'merged', count(*) FROM merged
UNION ALL SELECT 'export', count(*) FROM merged
UNION ALL SELECT 'quarantined', count(*) FROM merged WHERE NOT {VALID_TRACK_ID_PREDICATE}
UNION ALL SELECT 'dim_artist', count(DISTINCT coalesce(nullif(artist_primary, ''), 'Unknown Artist')) FROM facts
UNION ALL SELECT 'dim_track', count(DISTINCT track_id) FROM facts
UNION ALL SELECT 'dim_time', count(DISTINCT award_year) FROM facts WHERE award_year > 0
UNION ALL SELECT 'dim_award', count(DISTINCT (award_category, ceremony_title, nominee_name))
          FROM facts WHERE award_src_row IS NOT NULL
UNION ALL SELECT 'fact_music', count(*) FROM facts
"""

ETL_RESUME_AFTER_STOP = f"""
SELECT row_number() OVER (ORDER BY src_row, award_src_row) AS fact_id, track_id,
       coalesce(nullif(artist_primary, ''), 'Unknown Artist') AS artist_name, track_genre AS genre,
       CASE WHEN award_year > 0 THEN award_year END AS year, award_category AS category, ceremony_title, nominee_name,
       popularity, winner AS is_winner, award_src_row IS NOT NULL AS is_nominated
FROM ({MERGE_TRACKS_AWARDS}) WHERE {VALID_TRACK_ID_PREDICATE}
"""
