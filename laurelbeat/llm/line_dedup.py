"""Corpus-wide removal of duplicate and near-duplicate lines, using an exact set-similarity join.

1. Deduplicate identical lines, keeping one row for the first occurrence.
2. Apply prefix, positional and length filters to find candidate postings
   (:mod:`~laurelbeat.llm.line_prefixes`).
3. Pair candidate lines with earlier lines, and verify each pair by comparing word sets.
4. Rebuild each text from the lines that have no earlier match.

Only built-in Spark functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lead,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from laurelbeat.llm.documents import let, restore_documents, set_aside, store
from laurelbeat.llm.line_prefixes import (
    Candidates,
    Posting,
    extra_prefix_length,
    find_candidates,
    floor_multiply,
    split_words,
)
from laurelbeat.operators.joins import fan_out_join, lookup_join
from laurelbeat.sources.scratch import release

MIN_JACCARD = 0.8

# If more than this many lines share the same two rare tokens, they are treated as a likely near-duplicate group.
_SMALL_GROUP = 8


def deduplicate_lines(docs: DataFrame, min_jaccard: float = MIN_JACCARD) -> DataFrame:
    """Return each row's ``doc_id``, line counts ``n_lines`` and ``n_removed``, and deduplicated ``text``.

    Texts are split on line feeds, and lines are compared as sets of lowercased words split on ASCII whitespace. A line
    is removed if its Jaccard similarity to any earlier line, even a removed one, is at least ``min_jaccard``. Lines are
    ordered by ``doc_id`` (nulls first), then by position in the text. Blank lines are always kept, and long lines are
    never truncated for comparison.

    A null text has no lines and stays null. Different texts with the same ID are ordered by hash. Rows with the same ID
    and text are treated as one document and all get the same result.
    """
    return _deduplicate_document_lines(docs, min_jaccard).select(
        "doc_key.doc_id", "n_lines", "n_removed", "text"
    )


def drop_duplicate_lines(
    docs: DataFrame, min_jaccard: float = MIN_JACCARD
) -> DataFrame:
    """Replace each text with its :func:`deduplicate_lines` result, dropping documents that lose all their words."""
    is_modified = col("n_removed") > 0
    return restore_documents(
        _deduplicate_document_lines(docs, min_jaccard).filter(
            col("staying").isNotNull() | ~is_modified
        ),
        docs,
        is_modified,
    )


def _deduplicate_document_lines(docs: DataFrame, min_jaccard: float) -> DataFrame:
    """Remove duplicate lines. ``staying`` lists the retained non-blank line numbers, or is null if there are none."""
    if not 0.1 <= min_jaccard <= 1:
        raise ValueError("min_jaccard must lie between 0.1 and 1.")
    rows = set_aside(docs)
    threshold = Fraction(min_jaccard).limit_denominator(10_000)
    candidates = find_candidates(_first_occurrences(rows), threshold)
    matched = _find_near_duplicate_lines(rows, candidates, threshold)
    retained = store(_retained_line_numbers(candidates.lines, matched), "staying")
    release(candidates.lines, matched)

    def rebuild_document(all_lines: Column) -> Column:
        blank_line_numbers = array_compact(
            transform(all_lines, lambda line, i: when(~_has_word(line), i))
        )
        line_numbers = sort_array(
            concat(coalesce("staying", F.array()), blank_line_numbers)
        )
        return let(line_numbers, lambda indices: _select_lines(all_lines, indices))

    joined = lookup_join(rows, retained.hint("shuffle_hash"), "doc_key")
    return joined.select(
        "doc_key",
        "others",
        "staying",
        inline(transform(F.array(_split_lines()), rebuild_document)),
    )


def _select_lines(all_lines: Column, line_numbers: Column) -> Column:
    """Return a struct of ``n_lines``, ``n_removed`` and the ``text`` rebuilt from the given line numbers."""
    n_lines, n_retained = (
        zeroifnull(array_size(array)).cast("bigint")
        for array in (all_lines, line_numbers)
    )
    retained_text = array_join(transform(line_numbers, lambda i: all_lines[i]), "\n")
    text = when(n_retained < n_lines, retained_text).otherwise(col("text"))
    return struct(
        n_lines.alias("n_lines"),
        (n_lines - n_retained).alias("n_removed"),
        text.alias("text"),
    )


def _first_occurrences(rows: DataFrame) -> DataFrame:
    """Return each distinct non-blank line's ``content``, first position (``place``) and occurrence count (``copies``).

    The aggregation is sort-based. Leading the grouping key with a hash avoids most full string comparisons.
    """
    lines = rows.select(
        "doc_key.*", posexplode(_split_lines()).alias("number", "content")
    )
    by_content = lines.filter(_has_word(col("content"))).groupBy(
        xxhash64("content").alias("hash"), "content"
    )
    first_position = F.min(struct("doc_id", "text_hash", "number"))
    return by_content.agg(
        first_position.alias("place"), count("*").alias("copies")
    ).drop("hash")


def _find_near_duplicate_lines(
    rows: DataFrame, candidates: Candidates, threshold: Fraction
) -> DataFrame:
    """Return the distinct lines that are near-duplicates of an earlier line.

    One earlier match is enough to remove a line, so members of large near-duplicate groups are first compared only with
    their group's representatives. Lines that remain unmatched are then joined to all earlier postings.
    """
    line_positions = candidates.lines.select("line", "place", "copies").hint(
        "shuffle_hash"
    )
    # An inner join would push a filter to one side of the self-join, preventing shuffle exchange reuse.
    with_positions = candidates.postings.join(line_positions, "line", "left")
    next_token = lead("token").over(Window.partitionBy("line").orderBy("token"))
    doc_order = coalesce(col("place.doc_id").cast("bigint"), lit(-(1 << 63)))
    postings = store(
        with_positions.withColumns({"following": next_token, "doc_order": doc_order}),
        "postings",
    )
    contents = store(_lookup_line_contents(rows, postings), "contents")

    first_pass_matches = store(
        _verified(_pair_with_representatives(postings), contents, threshold), "settled"
    )
    pairs = _pair_with_earlier_lines(
        postings.join(first_pass_matches, "line", "anti"), postings, threshold
    )
    matched = store(
        first_pass_matches.union(_verified(pairs, contents, threshold)), "matched"
    )
    release(postings, contents, first_pass_matches)
    return matched


def _pair_with_representatives(postings: DataFrame) -> DataFrame:
    """Pair each ``line`` in a large group with the group's earliest and most duplicated lines, as ``partner``."""
    group_keys = ["token", "following"]
    most_duplicated = when(F.max("copies") > 1, max_by("line", "copies"))
    representatives = array_compact(
        F.array(min_by("line", "doc_order"), most_duplicated)
    )
    groups = postings.groupBy(*group_keys).agg(
        representatives.alias("leaders"), count("*").alias("members")
    )
    members = lookup_join(
        postings,
        groups.filter(col("members") > _SMALL_GROUP),
        group_keys,
        "inner",
        match_null=True,
    )
    return members.select("line", explode("leaders").alias("partner")).distinct()


def _pair_with_earlier_lines(
    unmatched: DataFrame, postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each unmatched ``line`` with every candidate ``partner`` in the same or an earlier document.

    A pair is kept only if enough of its shared tokens pass the filters.
    """
    others = postings.withColumnsRenamed(
        {name: f"other_{name}" for name in postings.columns if name != "token"}
    )
    hot_key_pairs = fan_out_join(
        unmatched.filter("crowded"),
        others.filter("other_crowded"),
        ["token"],
        "line",
        "other_line",
    )
    joined = (
        unmatched.filter("NOT crowded")
        .join(others.filter("NOT other_crowded"), "token")
        .unionByName(hot_key_pairs)
    )
    joined = joined.filter("other_doc_order <= doc_order").filter(
        Posting.named().may_match(Posting.named("other_"), threshold)
    )
    min_shared_tokens = 1 + extra_prefix_length(least("size", "other_size"))
    pairs = joined.groupBy(
        "line", col("other_line").alias("partner"), min_shared_tokens.alias("needed")
    ).count()
    return pairs.filter("count >= needed")


def _lookup_line_contents(rows: DataFrame, postings: DataFrame) -> DataFrame:
    """Look up the ``place`` and ``content`` of each ``line`` that has a posting."""
    line_refs = collect_list(struct("line", "place")).alias("wanted")
    refs_by_doc = _aggregate_per_document(
        postings.filter("following IS NULL").select("line", "place"), line_refs
    )

    def attach_content(all_lines: Column) -> Column:
        return transform(
            "wanted",
            lambda line: line.withField("content", all_lines[line["place"]["number"]]),
        )

    source_docs = lookup_join(
        rows, refs_by_doc.hint("shuffle_hash"), "doc_key", "inner"
    )
    return source_docs.select(
        inline(let(_split_lines(), attach_content))
    ).dropDuplicates(["line"])


def _verified(pairs: DataFrame, contents: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``line``, with its ``place``, that meets the Jaccard threshold with an earlier ``partner``."""
    partners = contents.toDF("partner", "partner_place", "partner_content")
    joined = lookup_join(
        lookup_join(pairs, contents, "line", "inner"), partners, "partner", "inner"
    ).filter("partner_place < place")

    def to_word_set(content: Column) -> Column:
        return array_except(split_words(content), F.array(lit("")))

    def meets_threshold(word_sets: Column) -> Column:
        overlap = size(array_intersect(word_sets[0], word_sets[1]))
        total_size = size(word_sets[0]) + size(word_sets[1])
        return floor_multiply(overlap, 1 + 1 / threshold) >= total_size

    matches = joined.filter(
        let(
            transform(F.array("content", "partner_content"), to_word_set),
            meets_threshold,
        )
    )
    return matches.select("line", "place").distinct()


def _retained_line_numbers(lines: DataFrame, matched: DataFrame) -> DataFrame:
    """Return each ``doc_key`` that has unmatched first occurrences, with their line numbers in ``staying``."""
    flagged_lines = lines.select("place", lit(False).alias("matched")).union(
        matched.select("place", lit(True))
    )
    retained = array_except(
        collect_list("number"), collect_list(when(col("matched"), col("number")))
    )
    return _aggregate_per_document(flagged_lines, retained.alias("staying")).filter(
        size("staying") > 0
    )


def _aggregate_per_document(lines: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate lines per ``doc_key``, grouping by its fields because Spark sorts numbers much faster than structs."""
    key_cols = ("doc_id", "text_hash")
    aggregated = (
        lines.select("*", "place.*")
        .repartition(*key_cols)
        .groupBy(*key_cols)
        .agg(agg_expr)
    )
    return aggregated.withColumn("doc_key", struct(*key_cols)).drop(*key_cols)


def _split_lines() -> Column:
    return split("text", "\n")


def _has_word(line: Column) -> Column:
    """Check whether a line is non-blank. Most lines start with a word, so the comparison short-circuits the regex."""
    return (line >= "!") | line.rlike(r"\S")
