"""Column expressions and DataFrame helpers shared by the document operators."""

from __future__ import annotations

import os
import threading
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    desc,
    length,
    lit,
    make_valid_utf8,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from laurelbeat.sources.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings_lock = threading.Lock()


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a scratch table on shared storage, with shuffle file cleanup enabled.

    Shuffle files can be as large as the corpus and would otherwise remain until the next JVM garbage collection.
    If the session already sets the cleanup option, its value is left unchanged.
    """
    conf = rows.sparkSession.conf
    with _settings_lock:
        if was_unset := conf.get(_SHUFFLE_CLEANUP, None) is None:
            conf.set(_SHUFFLE_CLEANUP, True)
    try:
        return materialize(rows, purpose)
    finally:
        if was_unset:
            conf.unset(_SHUFFLE_CLEANUP)


def doc_key() -> Column:
    """Build a sortable document key that handles null or duplicate ids. Rows with the same id and text share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc_key")


def valid_text() -> Column:
    """Return ``text`` as valid UTF-8: null becomes an empty string and invalid bytes become U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def set_aside(docs: DataFrame) -> DataFrame:
    """Select ``doc_key`` and ``text``, nesting the rest in ``others`` to avoid collisions with intermediate columns."""
    other_columns = struct("*").dropFields("text")
    return docs.select(doc_key(), "text", other_columns.alias("others"))


def restore_documents(
    rows: DataFrame, docs: DataFrame, is_modified: Column | None = None
) -> DataFrame:
    """Undo :func:`set_aside`. An integer ``n_chars`` column, if present, is recomputed where ``is_modified``."""
    columns = {
        name: col("text") if name == "text" else col("others")[name]
        for name in docs.columns
    }
    if is_modified is not None and dict(docs.dtypes).get("n_chars") in (
        "int",
        "bigint",
    ):
        columns["n_chars"] = when(is_modified, length("text")).otherwise(
            columns["n_chars"]
        )
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per element in higher-order functions."""
    return transform(array(value), body)[0]


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove byte ranges from binary ``data``. ``spans`` must hold sorted, disjoint ``(start, end)`` structs."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))

    def concat_remaining(content: Column) -> Column:
        parts = zip_with(
            starts,
            ends,
            lambda start, end: content.substr(start + 1, end - start).cast("string"),
        )
        return array_join(parts, "").cast("binary")

    return when(size(spans) > 0, let(data, concat_remaining)).otherwise(data)


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file from ``path``, defaulting to ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()


def list_languages(docs: DataFrame, max_languages: int) -> list[str]:
    """List distinct ``lang`` values, most frequent first. Raise above ``max_languages``, as each adds to model size."""
    counts = docs.filter(col("lang").isNotNull()).groupBy("lang").count()
    languages = [
        row.lang
        for row in counts.orderBy(desc("count"), "lang").take(max_languages + 1)
    ]
    if len(languages) > max_languages:
        raise ValueError(
            f"The column lang has more than {max_languages} values, so it cannot hold language codes."
        )
    return languages
