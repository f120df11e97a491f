"""Assemble CSV records from raw lines. Used for files of any size, in both batch and streaming reads.

Spark's CSV reader cannot split a file that has quoted line breaks, and infers the line ending from the first line.
Files are therefore read as lines, in blocks spread across tasks, and a window groups the lines of each record.

A record ends at LF, CR or CRLF, unless it is inside a quoted value. The quote state depends on all preceding lines,
but no task has to scan them all: two flags summarize the state transition of a line or a whole block. ``_opens`` is
true if it ends inside quotes when it starts outside them, and ``_stays_open`` if it does when it starts inside them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from laurelbeat.operators.joins import lookup_join

# Only a leading quote opens a quoted value, and text after the closing quote still belongs to the value. A stray
# quote, such as an inch mark, is therefore harmless, and an unterminated quote is closed by the next one.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_REST_OF_QUOTED = rf'{_QUOTED_TEXT}"[^,\r]*+'
VALUE = rf'(?:"{_REST_OF_QUOTED}|(?!")[^,\r]*+)'
_FURTHER_VALUES = rf"(?:[,\r]{VALUE})*+\z"
_LAST_VALUE = rf'(?:{VALUE}|"{_QUOTED_TEXT})'
_RECORD = rf"(?!\z)((?:{VALUE},)*+{_LAST_VALUE})\r?"

_BLOCK_KEY = ("_path", "_block")


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read all files in a directory as lines with file and block metadata. Byte-order marks are stripped."""
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        "value",
        col("_metadata.file_path").alias("_path"),
        col("_metadata.file_block_start").alias("_block"),
        col("_metadata.file_size").alias("_file_size"),
    )


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Combine lines into records with ``text``, source ``path``, a ``file_order`` sort key and an ``is_first`` flag."""
    value = col("value")
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("_row")
    flagged_df = lines_df.withColumns(
        {
            "_row": monotonically_increasing_id(),
            "_opens": value.contains('"')
            & ~value.rlike(rf"\A{VALUE}{_FURTHER_VALUES}"),
            "_stays_open": ~value.contains('"')
            | ~value.rlike(rf"\A{_REST_OF_QUOTED}{_FURTHER_VALUES}"),
        }
    )
    cumulative_df = _accumulate_quote_state(flagged_df, block_window)
    line_states_df = cumulative_df.withColumns(
        {
            "_opened": lag("_opens", 1, False).over(block_window),
            "_stayed_open": lag("_stays_open", 1, True).over(block_window),
            "_is_first": (col("_block") == 0) & (row_number().over(block_window) == 1),
        }
    )
    if _may_be_split(lines_df):
        assembled_df = _join_within_blocks(
            lookup_join(
                line_states_df,
                _get_block_start_states(cumulative_df),
                _BLOCK_KEY,
                "inner",
            )
        )
        # Each block leaves at most two fragments to merge across block boundaries.
        is_complete = col("_starts") & col("_ends")
        assembled_df = assembled_df.filter(is_complete).unionByName(
            _join_fragments(assembled_df.filter(~is_complete), "_path")
        )
    else:
        assembled_df = _join_within_blocks(
            line_states_df.withColumn("_starts_open", lit(False))
        )

    record_texts = when(
        value.contains("\r"), regexp_extract_all(value, lit(_RECORD))
    ).otherwise(array(value))
    return assembled_df.select(
        "*", posexplode(record_texts).alias("_part", "text")
    ).select(
        "text",
        col("_path").alias("path"),
        struct("_path", "_block", "_row", "_part").alias("file_order"),
        (col("_is_first") & (col("_part") == 0)).alias("is_first"),
    )


def _may_be_split(lines_df: DataFrame) -> bool:
    """Check whether any file is large enough for Spark to split. If not, no record crosses a block boundary."""
    sql_conf = lines_df.sparkSession._jsparkSession.sessionState().conf()
    min_split_bytes = min(
        sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes()
    )
    return not lines_df.filter(col("_file_size") > min_split_bytes).isEmpty()


def _accumulate_quote_state(flagged_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Make the quote flags cumulative over ``window``. Equal flags set the state; unequal flags keep or toggle it."""
    opens = col("_opens")
    stays_open = col("_stays_open")
    toggle_count = col("_flips")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base_state = last(
        when(opens == stays_open, opens.cast("int") - toggle_count), ignorenulls=True
    ).over(running_window)

    def is_open(initial_state: int) -> Column:
        return (coalesce(base_state, lit(initial_state)) + toggle_count) % 2 == 1

    toggles_df = flagged_df.withColumn(
        "_flips", count_if(opens & ~stays_open).over(running_window)
    )
    return toggles_df.withColumns({"_opens": is_open(0), "_stays_open": is_open(1)})


def _get_block_start_states(cumulative_df: DataFrame) -> DataFrame:
    """Return one row per block, with ``_starts_open`` set if the block starts inside a quoted value."""
    file_window = Window.partitionBy("_path").orderBy("_block")
    end_flags = (max_by(flag, "_row").alias(flag) for flag in ("_opens", "_stays_open"))
    blocks_df = _accumulate_quote_state(
        cumulative_df.groupBy(*_BLOCK_KEY).agg(*end_flags), file_window
    )
    return blocks_df.select(
        *_BLOCK_KEY, lag("_opens", 1, False).over(file_window).alias("_starts_open")
    )


def _join_within_blocks(line_states_df: DataFrame) -> DataFrame:
    fragments_df = line_states_df.selectExpr(
        "*",
        "NOT if(_starts_open, _stayed_open, _opened) AS _starts",
        "NOT if(_starts_open, _stays_open, _opens) AS _ends",
    )
    return _join_fragments(fragments_df, *_BLOCK_KEY)


def _join_fragments(fragments_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Concatenate consecutive fragments of a record that share the same ``partition_cols`` values."""
    running_window = Window.partitionBy(*partition_cols).orderBy(
        *(name for name in ("_block", "_row") if name not in partition_cols)
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flags = ("_is_first", "_starts", "_ends")
    return (
        fragments_df.withColumn("_record_no", count_if("_starts").over(running_window))
        .groupBy(*partition_cols, "_record_no")
        .agg(
            sort_array(collect_list(struct("_block", "_row", "value"))).alias(
                "_pieces"
            ),
            *(bool_or(flag).alias(flag) for flag in flags),
        )
        .selectExpr(
            "_path",
            "_pieces[0]._block AS _block",
            "_pieces[0]._row AS _row",
            r"array_join(_pieces.value, '\n') AS value",
            *flags,
        )
    )
