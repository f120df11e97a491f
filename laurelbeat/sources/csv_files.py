"""Read and write CSV files with headers: comma-delimited, double-quoted, quotes escaped by doubling, backslash literal.

The readers return *records*: every field as a string, plus

- ``file_name``, the record's source file;
- ``refused_record``, the raw text if the record has more fields than expected, otherwise null;
- ``file_order``, a sort key that preserves the original record order within a file.

Headers and blank records are skipped, and short records are padded with nulls. A file may also be delivered as a
``file_name=<name>`` directory of part files, each with a header, which are read as one file in path order.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import count
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    avg,
    col,
    concat,
    element_at,
    from_csv,
    inline,
    length,
    lit,
    nullif,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    size,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from laurelbeat.operators.joins import lookup_join
from laurelbeat.operators.ranking import first_per_key
from laurelbeat.sources.csv_lines import VALUE, assemble_records, read_lines
from laurelbeat.sources.scratch import materialize

RECORDS_PER_FILE = 1_000_000

# If the headers contain more distinct field names than this in total, the files are assumed to have no headers.
MAX_FIELDS = 10_000

# Name assigned to the first field when it is unnamed or has the pandas placeholder name.
INDEX_FIELD = "src_row"
_UNNAMED_INDEX = "Unnamed: 0"

_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}


def read_records(spark: SparkSession, folder: str, fields: Sequence[str]) -> DataFrame:
    """Read all files in a directory using the given ``fields``. Each file's first record is skipped, even if blank."""
    return records_of_lines(read_lines(spark.read, folder), fields)


def records_of_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse the lines of complete files, such as a streaming micro-batch, as :func:`read_records` does."""
    raw_df = assemble_records(lines).where(~col("is_first") & is_non_blank(col("text")))
    value_cols = (col("values")[index].alias(name) for index, name in enumerate(fields))
    return _select_record_columns(
        _with_parsed_values(raw_df, len(fields)), value_cols, lit(len(fields))
    )


class HeaderCsvReader:
    """Read each CSV file in a directory using its own header, which is its first non-blank record.

    ``fields`` lists the names from all headers, ordered by average position. Names must match exactly. Duplicate
    names in a header become ``name.1``, ``name.2`` and so on. An unnamed first field is the row index
    :data:`INDEX_FIELD`; other unnamed fields cannot be read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._texts = materialize(
            assemble_records(read_lines(spark.read, folder)).where(
                is_non_blank(col("text"))
            ),
            "records",
        )
        headers_df = materialize(
            first_per_key(self._texts, ["path"], ["file_order"]), "headers"
        )
        self._widest = headers_df.agg(F.max(_field_count())).first()[0] or 1
        self._headers = _with_parsed_values(headers_df, self._widest).select(
            "path",
            col("file_order").alias("header_order"),
            _field_count().alias("width"),
            _header_names().alias("names"),
        )
        positions_df = self._headers.select(
            posexplode("names").alias("place", "name")
        ).dropna()
        field_rows = (
            positions_df.groupBy("name")
            .agg(avg("place").alias("place"))
            .orderBy("place", "name")
            .take(MAX_FIELDS + 1)
        )
        if len(field_rows) > MAX_FIELDS:
            raise ValueError(
                f"The first records of the files in {folder} hold over {MAX_FIELDS} different names."
            )
        self.fields = [name for name, _ in field_rows]

    def lacking(self, required: Sequence[str]) -> DataFrame:
        """Return ``file_name`` and ``missing_fields`` for each file that is missing a required field."""
        files_df = self._headers.select(
            _file_name(), _missing_fields(required).alias("missing_fields")
        )
        return files_df.where(size("missing_fields") > 0).distinct()

    def records(
        self, column_mapping: Mapping[str, str], required: Sequence[str] = ()
    ) -> DataFrame:
        """Return the records from files that contain all ``required`` fields.

        ``column_mapping`` maps each selected field to its output column. Fields missing from a file are null.
        """
        positions = array(
            *(
                nullif(array_position("names", field), lit(0))
                for field in column_mapping
            )
        ).cast("array<int>")
        layouts_df = (
            self._headers.where(size(_missing_fields(required)) == 0)
            .withColumn("places", positions)
            .drop("names")
        )
        raw_df = lookup_join(self._texts, layouts_df, "path", "inner").where(
            col("file_order") != col("header_order")
        )
        value_cols = (
            element_at("values", col("places")[index]).alias(name)
            for index, name in enumerate(column_mapping.values())
        )
        return _select_record_columns(
            _with_parsed_values(raw_df, self._widest), value_cols, col("width")
        )


def column_names(fields: Iterable[str], reserved: Iterable[str] = ()) -> dict[str, str]:
    """Map each field to a Spark-safe column name, which :func:`write_csv` decodes on write.

    Dots and backticks, which Spark parses as syntax, are percent-encoded. Names that collide case-insensitively
    get a numeric suffix, like duplicates.
    """
    column_mapping = {}
    used_names = {
        name.lower()
        for name in ("file_name", "refused_record", "file_order", *reserved)
    }
    for field in fields:
        candidates = (f"{field}.{suffix}" if suffix else field for suffix in count())
        encoded = (
            re.sub(r"[%.`*]|^_", lambda match: f"%{ord(match[0]):X}", candidate)
            for candidate in candidates
        )
        column_mapping[field] = next(
            name for name in encoded if name.lower() not in used_names
        )
        used_names.add(column_mapping[field].lower())
    return column_mapping


def field_name(column: str) -> str:
    """Decode a percent-encoded column name to its CSV header name."""
    return unquote(column)


def is_non_blank(text: Column) -> Column:
    """Check whether a record contains anything other than spaces and tabs."""
    return text.rlike(r"[^ \t]")


def write_csv(df: DataFrame, folder: str) -> int:
    """Overwrite a CSV directory and return the row count. Nulls and empty strings are both written as empty fields."""
    observation = Observation()
    output_df = df.observe(observation, F.count("*").alias("rows")).toDF(
        *map(field_name, df.columns)
    )
    output_df.write.mode("overwrite").options(
        **_DIALECT,
        header=True,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(folder)
    return observation.get["rows"]


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`. Only empty fields become null, and malformed records raise an error."""
    reader = spark.read.schema(schema).options(
        **_DIALECT, header=True, multiLine=True, recursiveFileLookup=True
    )
    return reader.csv(folder, mode="FAILFAST")


def _with_parsed_values(raw_df: DataFrame, num_fields: int) -> DataFrame:
    """Parse the first ``num_fields`` fields into a ``values`` array. The ``inline`` generator avoids repeated parsing."""
    temp_cols = [f"_{index}" for index in range(num_fields)]
    parsed = from_csv(
        "text", ", ".join(f"{name} string" for name in temp_cols), _DIALECT
    )
    return (
        raw_df.select("*", inline(array(parsed)))
        .withColumn("values", array(*temp_cols))
        .drop(*temp_cols)
    )


def _field_count() -> Column:
    return length(regexp_replace("text", rf'{VALUE}|(?s)".*', "")) + 1


def _header_names() -> Column:
    """Derive field names from a header's ``values``, naming the index field and suffixing duplicates."""

    def resolve_name(value: Column, position: Column) -> Column:
        prior_count = size(
            F.filter(F.slice("values", 1, position), lambda x: x == value)
        )
        is_index = (position == 0) & (value.isNull() | (value == _UNNAMED_INDEX))
        return (
            when(is_index, INDEX_FIELD)
            .when(prior_count > 0, concat(value, lit("."), prior_count))
            .otherwise(value)
        )

    return transform("values", resolve_name)


def _missing_fields(required: Sequence[str]) -> Column:
    return array_except(lit(list(required)).cast("array<string>"), "names")


def _select_record_columns(
    parsed_df: DataFrame, value_cols: Iterable[Column], num_fields: Column
) -> DataFrame:
    text = col("text")
    may_have_extra_fields = (
        octet_length(text) - octet_length(replace(text, lit(","))) >= num_fields
    )
    rejected_record = when(may_have_extra_fields & (_field_count() > num_fields), text)
    return parsed_df.select(
        _file_name(), *value_cols, rejected_record.alias("refused_record"), "file_order"
    )


def _file_name() -> Column:
    def unescape(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    uri = col("path")
    partition_value = substring_index(substring_index(uri, "/file_name=", -1), "/", 1)
    return (
        when(~uri.contains("/file_name="), unescape(substring_index(uri, "/", -1)))
        .when(partition_value == "__HIVE_DEFAULT_PARTITION__", "")
        .otherwise(unescape(unescape(partition_value)))
    ).alias("file_name")
