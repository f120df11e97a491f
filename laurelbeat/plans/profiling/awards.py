"""Data profiles of the raw awards table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from laurelbeat.operators.ranking import most_frequent, value_counts
from laurelbeat.plans.etl.cleaning import parse_award_year


def summarise_awards(awards_raw: DataFrame) -> DataFrame:
    """Return one row with the row count, year range, and distinct counts of years, artists and categories."""
    return awards_raw.withColumn("year", parse_award_year()).agg(
        count("*").alias("award_rows"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        count_distinct("year").alias("distinct_years"),
        count_distinct("artist").alias("distinct_award_artists"),
        count_distinct("category").alias("distinct_categories"),
    )


def get_first_entries(awards_raw: DataFrame, limit: int = 3) -> DataFrame:
    """Return the first ``limit`` entries in source file order."""
    return awards_raw.orderBy("src_row").limit(limit)


def winner_distribution(awards_raw: DataFrame) -> DataFrame:
    """Count entries per raw ``winner`` value, including null, to show whether the data contains losing nominees."""
    return value_counts(awards_raw, "winner", keep_null=True)


def awards_per_year(awards_raw: DataFrame) -> DataFrame:
    """Count entries per parseable year. Unlike the warehouse reports, there is no fan-out from joining to tracks."""
    per_raw_year = value_counts(awards_raw, "year")
    per_year = per_raw_year.groupBy(parse_award_year().alias("year")).agg(
        F.sum("row_count").alias("row_count")
    )
    return per_year.dropna().orderBy("year")


def top_categories(awards_raw: DataFrame, limit: int = 15) -> DataFrame:
    """Return the most frequent award categories."""
    return most_frequent(awards_raw, "category", limit)


def top_artist_credits(awards_raw: DataFrame, limit: int = 15) -> DataFrame:
    """Return the most frequent artist credits, without normalising them."""
    return most_frequent(awards_raw, "artist", limit)
