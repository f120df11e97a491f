"""Deterministic sampling. Rows are selected by a hash of their id, independent of row order and task retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit

from laurelbeat.functions.numbers import deterministic_uniform
from laurelbeat.operators.joins import lookup_join
from laurelbeat.operators.ranking import top_per_key
from laurelbeat.sources.scratch import materialize


def sample_per_group(
    df: DataFrame, group_col: str, id_col: str, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows uniformly from each group, numbered by ``draw_no``.

    ``weight`` is the number of rows in the group that each sampled row represents.
    """
    group_sizes = materialize(
        df.groupBy(group_col).agg(count("*").alias("_rows")), "group-sizes"
    )
    sample_hash = deterministic_uniform(id_col, "sample")
    joined_df = lookup_join(df, group_sizes, group_col, "inner", match_null=True)
    # Prefilter, as only low hashes can be selected. The probability that fewer than `sample_size` pass is below 1e-40.
    candidates = joined_df.filter(sample_hash * col("_rows") < 4 * sample_size + 100)
    sampled_df = top_per_key(
        candidates, [group_col], [sample_hash, id_col], sample_size, "draw_no"
    )
    return sampled_df.withColumn(
        "weight", col("_rows") / least("_rows", lit(sample_size))
    ).drop("_rows")
