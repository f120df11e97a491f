"""DuckDB reference queries that define the expected report results for the tables in a data directory."""

from laurelbeat.functions.duckdb_sql import exact_mean, finite, round_measure

_STATUS = "if(is_winner, 'Award Winner', 'No Award') AS status"
_CHARTED_FEATURES = (
    "danceability",
    "energy",
    "acousticness",
    "valence",
    "speechiness",
    "liveness",
)


def box_plot_stats_sql(source_sql: str) -> str:
    """Build SQL that computes box plot statistics from the (status, popularity) rows of ``source_sql``."""
    return f"""
    SELECT status, count(*) AS value_count, q1, median, q3, min(popularity) FILTER (inside) AS whisker_low,
           max(popularity) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
    FROM (
        SELECT *, popularity BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM ({source_sql}) JOIN (
            SELECT status, quantile_cont(popularity::DOUBLE, 0.25) AS q1,
                   quantile_cont(popularity::DOUBLE, 0.5) AS median, quantile_cont(popularity::DOUBLE, 0.75) AS q3
            FROM ({source_sql}) GROUP BY status) USING (status))
    GROUP BY status, q1, median, q3
    """


def _unpivot_sql(report_sql: str, keys: str, variable_column: str = "metric") -> str:
    cast_sql = f"SELECT {keys}, COLUMNS(* EXCLUDE ({keys}))::DOUBLE FROM ({report_sql})"
    return f"FROM ({cast_sql}) UNPIVOT INCLUDE NULLS (value FOR {variable_column} IN (COLUMNS(* EXCLUDE ({keys}))))"


def _with_label_sql(report_sql: str, label_column: str | None) -> str:
    if label_column is None:
        return f"SELECT 'all' AS label, * FROM ({report_sql})"
    return f"SELECT {label_column}::VARCHAR AS label, * EXCLUDE ({label_column}) FROM ({report_sql})"


WAREHOUSE_COUNTS = """
SELECT (SELECT count(*) FROM wh_artist) AS artists, (SELECT count(*) FROM wh_track) AS tracks,
       (SELECT count(*) FROM wh_time) AS years, (SELECT count(*) FROM wh_award) AS awards,
       count(*) AS facts, count(*) > 0 AS ready
FROM wh_fact
"""

HEADLINE_KPIS = f"""
SELECT count(DISTINCT track_id) AS total_tracks, count(DISTINCT artist_id) AS total_artists,
       count(DISTINCT artist_id) FILTER (is_winner) AS winning_artists,
       (SELECT {exact_mean("popularity", 1)} FROM wh_fact WHERE is_winner) AS avg_pop_winner,
       (SELECT {exact_mean("popularity", 1)} FROM wh_fact WHERE NOT is_winner) AS avg_pop_non_winner,
       count(DISTINCT year) FILTER (is_winner) AS winning_years
FROM wh_fact LEFT JOIN wh_time USING (time_id)
"""

WINNER_NOMINEE_COUNTS = """
SELECT sum((is_winner IS TRUE)::INTEGER)::BIGINT AS winner_rows,
       sum((is_nominated IS TRUE)::INTEGER)::BIGINT AS nominated_rows
FROM wh_fact
"""

POPULARITY_BY_STATUS = f"""
SELECT if(is_winner, 'Winner', if(is_nominated, 'Nominated', 'No Award')) AS award_status,
       {exact_mean("popularity", 2)} AS avg_popularity, count(*) AS rows_count
FROM wh_fact GROUP BY ALL ORDER BY avg_popularity DESC NULLS FIRST, award_status
"""

TOP_ARTISTS = f"""
SELECT artist_name, {exact_mean("popularity", 2)} AS avg_popularity, count(*) AS tracks_considered
FROM wh_fact JOIN wh_artist USING (artist_id)
GROUP BY ALL ORDER BY avg_popularity DESC NULLS FIRST, tracks_considered DESC, artist_name LIMIT 10
"""

TOP_ACTIVE_ARTISTS = f"""
SELECT artist_name, {exact_mean("popularity", 1)} AS avg_popularity, count(DISTINCT track_id) AS total_tracks
FROM wh_fact JOIN wh_artist USING (artist_id) WHERE popularity > 0
GROUP BY ALL ORDER BY avg_popularity DESC, artist_name LIMIT 10
"""

WINS_VS_POPULARITY = f"""
SELECT artist_name, count(*) AS award_wins, {exact_mean("popularity", 1)} AS avg_popularity,
       count(DISTINCT track_id) AS total_tracks
FROM wh_fact JOIN wh_artist USING (artist_id) WHERE is_winner
GROUP BY ALL HAVING award_wins >= 2 ORDER BY award_wins DESC, artist_name LIMIT 50
"""

YEARLY_TREND = """
SELECT year, count(*) FILTER (is_nominated) AS nominations, count(*) FILTER (is_winner) AS winners
FROM wh_fact JOIN wh_time USING (time_id) WHERE year > 0 GROUP BY ALL ORDER BY year
"""

WINS_BY_YEAR = f"SELECT year, winners AS total_wins FROM ({YEARLY_TREND}) WHERE winners > 0 ORDER BY year"

TOP_WINNING_CATEGORIES = """
SELECT category, count(*) AS winner_count FROM wh_fact JOIN wh_award USING (award_id) WHERE is_winner
GROUP BY ALL ORDER BY winner_count DESC, category LIMIT 15
"""

TOP_AWARD_CATEGORIES = (
    f"SELECT category, winner_count AS total_awards FROM ({TOP_WINNING_CATEGORIES})"
)

NOMINATED_GENRES = f"""
SELECT genre, {exact_mean("popularity", 2)} AS avg_popularity, count(*) AS track_rows
FROM wh_fact JOIN wh_track USING (track_id) WHERE is_nominated
GROUP BY ALL HAVING track_rows >= 30 ORDER BY avg_popularity DESC NULLS FIRST, genre NULLS LAST LIMIT 20
"""

AUDIO_PROFILE = f"""
SELECT {_STATUS}, {", ".join(f"{round_measure(f'avg({finite(name)})')} AS {name}" for name in _CHARTED_FEATURES)}
FROM wh_fact JOIN wh_track USING (track_id) GROUP BY ALL
"""

AUDIO_PROFILE_LONG = _unpivot_sql(AUDIO_PROFILE, "status", "feature")

GENRE_DECADE_TOTALS = """
SELECT genre, decade, count(*) AS fact_rows, count(*) FILTER (is_winner) AS winning_rows,
       count(DISTINCT track_id) AS tracks, count(DISTINCT award_id) AS awards
FROM (SELECT coalesce(genre, 'unknown') AS genre, year // 10 * 10 AS decade, is_winner, track_id, award_id
      FROM wh_fact JOIN wh_track USING (track_id) JOIN wh_time USING (time_id) WHERE year > 0)
GROUP BY CUBE (genre, decade) HAVING fact_rows > 0
"""

FACT_GRAIN_REPEATS = """
SELECT artist_id, track_id, time_id, category, count(*) AS fact_rows, count(DISTINCT award_id) AS distinct_awards,
       min(fact_id) AS first_fact_id
FROM wh_fact LEFT JOIN wh_award USING (award_id) GROUP BY ALL HAVING fact_rows > 1
"""

POPULARITY_ROWS = f"SELECT {_STATUS}, popularity FROM wh_fact WHERE popularity > 0"

POPULARITY_BOX_BY_STATUS = box_plot_stats_sql(POPULARITY_ROWS)

POPULARITY_DENSITY = f"""
SELECT status, x::INTEGER AS popularity, avg(exp(-pow((x - v) / 3, 2) / 2) / (3 * sqrt(2 * pi()))) AS density
FROM (SELECT status, popularity AS v, unnest(range(101)) AS x FROM ({POPULARITY_ROWS})) GROUP BY ALL
"""

_PANEL_ROWS = " UNION ALL ".join(
    f"SELECT '{panel}' AS panel, * FROM ({_unpivot_sql(_with_label_sql(report_sql, label_column), 'label')})"
    for panel, report_sql, label_column in (
        ("headline_kpis", HEADLINE_KPIS, None),
        ("top_active_artists", TOP_ACTIVE_ARTISTS, "artist_name"),
        ("wins_by_year", WINS_BY_YEAR, "year"),
        ("popularity_box_by_status", POPULARITY_BOX_BY_STATUS, "status"),
        ("top_winning_categories", TOP_AWARD_CATEGORIES, "category"),
        ("audio_profile", AUDIO_PROFILE, "status"),
        ("wins_vs_popularity", WINS_VS_POPULARITY, "artist_name"),
    )
)

DASHBOARD_REFRESH = f"SELECT * FROM ({_PANEL_ROWS}) WHERE EXISTS (FROM wh_fact)"


def _report_pack_rows_sql(
    name: str, report_sql: str, label_column: str | None, order_by: str
) -> str:
    ranked_sql = f"SELECT (row_number() OVER (ORDER BY {order_by}))::INTEGER AS position, * FROM ({report_sql})"
    return f"SELECT '{name}' AS report, * FROM ({_unpivot_sql(_with_label_sql(ranked_sql, label_column), 'position, label')})"


_POPULARITY_DESC_ORDER = "avg_popularity DESC NULLS FIRST"

SQL_REPORT_PACK = " UNION ALL ".join(
    _report_pack_rows_sql(*report)
    for report in (
        (
            "top_artists",
            TOP_ARTISTS,
            "artist_name",
            f"{_POPULARITY_DESC_ORDER}, tracks_considered DESC, artist_name",
        ),
        ("winner_nominee_counts", WINNER_NOMINEE_COUNTS, None, "winner_rows"),
        (
            "popularity_by_status",
            POPULARITY_BY_STATUS,
            "award_status",
            f"{_POPULARITY_DESC_ORDER}, award_status",
        ),
        ("yearly_trend", YEARLY_TREND, "year", "year"),
        (
            "top_winning_categories",
            TOP_WINNING_CATEGORIES,
            "category",
            "winner_count DESC, category",
        ),
        (
            "nominated_genres",
            NOMINATED_GENRES,
            "genre",
            f"{_POPULARITY_DESC_ORDER}, genre NULLS LAST",
        ),
    )
)
