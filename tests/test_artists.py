"""Tests comparing artist matching and graph jobs with brute-force results. The misspelt names are synthetic."""

from __future__ import annotations

import random
import re
from itertools import combinations, product
from string import ascii_lowercase

import pyarrow as pa
import pytest

from laurelbeat.functions.duckdb_sql import match_key
from laurelbeat.operators import edit_distance
from laurelbeat.operators.edit_distance import (
    CROWD,
    LONG_NAME,
    nearest_names,
    one_edit_links,
)
from laurelbeat.operators.graph import connected_components
from laurelbeat.plans.artists import queries
from laurelbeat.plans.artists.duckdb_sql import COLLABORATION_PAIRS, TRACK_ARTIST_BRIDGE
from laurelbeat.plans.etl.duckdb_sql import CLEAN_AWARDS, CLEAN_TRACKS
from tests import brute_force
from tests.support import (
    LARGE_DATA_CONF,
    get_final_plan,
    count_shuffled_rows,
    run_duckdb,
    settings,
    to_sorted_tuples,
    write_data_folder,
)


def query_artist_keys(sql: str, folder: str) -> list[str]:
    return sorted(set(run_duckdb(sql, folder)["artist_key"].to_pylist()))


def add_typos(name: str, num_edits: int, rng: random.Random, alphabet: str) -> str:
    for _ in range(num_edits):
        position = rng.choice(
            [0, len(name) - 1, len(name), *rng.sample(range(len(name)), 3)]
        )
        suffix_start, num_inserted = rng.choice(
            [(position, 1), (position + 1, 1), (position + 1, 0)]
        )
        name = (
            name[:position] + rng.choice(alphabet) * num_inserted + name[suffix_start:]
        )
    return name


def generate_similar_names(seed: int) -> list[str]:
    """Generate clusters of names over a small alphabet: short, long and near the ``LONG_NAME`` algorithm cutoff."""
    rng, alphabet = random.Random(seed), "ab𝒸"
    lengths = [6, 7, 12, *range(LONG_NAME - 2, LONG_NAME + 5), 150]
    base_names = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    return sorted(
        {
            add_typos(base_name, rng.randrange(4), rng, alphabet)
            for base_name in base_names
            for _ in range(16)
        }
    )


def create_names_df(spark, names):
    return spark.createDataFrame(pa.table({"name": names}))


@pytest.mark.parametrize("seed", [0, 1])
def test_nearest_names_matches_brute_force(spark, seed):
    names = generate_similar_names(seed)
    query_names, known_names = names[::2], names[1::2]
    with settings(spark, LARGE_DATA_CONF):
        actual = to_sorted_tuples(
            nearest_names(
                create_names_df(spark, query_names), create_names_df(spark, known_names)
            )
        )
    assert actual == brute_force.nearest_names(query_names, known_names)


@pytest.mark.parametrize("crowd", [0, 2])
def test_nearest_names_matches_brute_force_with_oversized_blocks(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(edit_distance, "CROWD", crowd)
    names = generate_similar_names(2)
    query_names, known_names = names[::2], names[1::2]
    with settings(spark, LARGE_DATA_CONF):
        actual = to_sorted_tuples(
            nearest_names(
                create_names_df(spark, query_names), create_names_df(spark, known_names)
            )
        )
    assert actual == brute_force.nearest_names(query_names, known_names)


def test_matches_names_with_two_edits_at_any_position(spark):
    def generate_one_edit_variants(name: str) -> set[str]:
        edits = product(range(len(name) + 1), ("", "𝒸"), (0, 1))
        return {
            name[:position] + inserted + name[position + num_deleted :]
            for position, inserted, num_deleted in edits
        }

    known_names = [
        "".join(chr(0x4E00 + 100 * length + position) for position in range(length))
        for length in range(6, 15)
    ]
    expected = sorted(
        (typo, name, brute_force.edit_distance(typo, name))
        for name in known_names
        for typo in set().union(
            *map(generate_one_edit_variants, generate_one_edit_variants(name))
        )
    )
    query_names = [typo for typo, _, _ in expected]
    assert (
        to_sorted_tuples(
            nearest_names(
                create_names_df(spark, query_names), create_names_df(spark, known_names)
            )
        )
        == expected
    )


def test_ignores_nulls_and_matches_empty_short_and_duplicate_names(spark):
    query_names = ["", "a", "xy", "xy", "abcde", "wxyz"]
    known_names = ["", "b", "abc", "abc"]
    matches_df = nearest_names(
        create_names_df(spark, [*query_names, None]),
        create_names_df(spark, [*known_names, None]),
    )
    assert to_sorted_tuples(matches_df) == brute_force.nearest_names(
        set(query_names), known_names
    )


def test_dissimilar_names_use_sort_merge_join_with_bounded_shuffle(spark):
    rng = random.Random(0)
    known_names = ["".join(rng.choices(ascii_lowercase, k=20)) for _ in range(500)]
    input_dfs = create_names_df(
        spark, [name[1:] for name in known_names[:50]]
    ), create_names_df(spark, known_names)
    with settings(spark, LARGE_DATA_CONF):
        shuffled_row_count = count_shuffled_rows(
            spark, lambda: nearest_names(*input_dfs).collect()
        )
    # Shuffling every deletion variant would produce 211 rows per 20-character name.
    assert len(known_names) < shuffled_row_count < 25 * len(known_names)
    assert re.search(
        r"SortMergeJoin \[\S*skeleton.*Inner", get_final_plan(nearest_names(*input_dfs))
    )


def test_oversized_block_avoids_all_pairs_comparison(spark):
    names = [f"session player {chr(0x4E00 + index)}" for index in range(8 * CROWD)]
    query_names, known_names = names[::2], names[1::2]
    input_dfs = create_names_df(spark, query_names), create_names_df(spark, known_names)
    assert edit_distance._short_pairs(*input_dfs).count() < CROWD * len(query_names)
    assert to_sorted_tuples(nearest_names(*input_dfs)) == [
        (name, known_names[0], 1) for name in query_names
    ]


@pytest.mark.parametrize("seed", [0, 1])
def test_links_connect_all_names_one_edit_apart(spark, seed):
    names = generate_similar_names(seed)
    pairs = [
        pair
        for pair in combinations(names, 2)
        if brute_force.is_within_edit_distance(*pair, 1)
    ]
    links = to_sorted_tuples(one_edit_links(create_names_df(spark, names)))
    assert brute_force.components(names, links) == brute_force.components(names, pairs)


def test_link_count_is_linear_for_names_differing_at_one_position(spark):
    names = [f"session player {chr(0x4E00 + index)}" for index in range(500)]
    assert one_edit_links(create_names_df(spark, names)).count() == 499


def test_components_converge_on_long_chain_and_star_graphs(spark):
    nodes = list(range(3000))
    chain = random.Random(0).sample(nodes[:1500], 1500)
    edges = [
        *zip(chain, chain[1:]),
        *((2499, leaf) for leaf in range(1500, 2500)),
        (2600, 2601),
        (2601, 2600),
    ]
    nodes_df = spark.createDataFrame(pa.table({"node": nodes}))
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    with settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        actual = to_sorted_tuples(
            connected_components(nodes_df, edges_df, batches_at_once=1)
        )
    assert actual == brute_force.components(nodes, edges)


@pytest.mark.job("fuzzy_artist_match")
def test_fuzzy_artist_match(result, folder):
    catalogue_keys = [
        key for key in query_artist_keys(CLEAN_TRACKS, folder) if len(key) >= 6
    ]
    award_keys = run_duckdb(CLEAN_AWARDS, folder)["artist_key"].to_pylist()
    unmatched_keys = {key for key in award_keys if len(key) >= 6} - set(catalogue_keys)
    expected = [
        (*match, award_keys.count(match[0]))
        for match in brute_force.nearest_names(unmatched_keys, catalogue_keys)
    ]
    assert to_sorted_tuples(result) == expected


@pytest.mark.job("artist_alias_groups")
def test_artist_alias_groups(result, folder):
    award_keys = query_artist_keys(
        f"SELECT {match_key('artist')} AS artist_key FROM awards_raw WHERE artist IS NOT NULL",
        folder,
    )
    names = {*query_artist_keys(TRACK_ARTIST_BRIDGE, folder), *award_keys} - {
        "",
        "unknown artist",
    }
    normalized = {name: name.translate(dict.fromkeys(b" '\"-")) for name in names}
    links = (
        (a, b)
        for a, b in combinations(names, 2)
        if normalized[a] == normalized[b]
        or (min(len(a), len(b)) >= 6 and brute_force.is_within_edit_distance(a, b, 1))
    )
    assert to_sorted_tuples(result) == brute_force.components(names, links)


@pytest.mark.job("collaboration_components")
def test_collaboration_components(result, folder):
    edges = [
        pair[:2] for pair in to_sorted_tuples(run_duckdb(COLLABORATION_PAIRS, folder))
    ]
    expected = brute_force.components(
        query_artist_keys(TRACK_ARTIST_BRIDGE, folder), edges
    )
    assert to_sorted_tuples(result) == expected


@pytest.mark.job("artist_influence_rank")
def test_artist_influence_rank(result, folder):
    weights = {
        (a, b): shared_tracks
        for a, b, shared_tracks, _ in to_sorted_tuples(
            run_duckdb(COLLABORATION_PAIRS, folder)
        )
    }
    expected = brute_force.page_rank(
        query_artist_keys(TRACK_ARTIST_BRIDGE, folder), weights, rounds=20
    )
    assert to_sorted_tuples(result) == [
        (artist, degree, pytest.approx(score, rel=1e-11, abs=0))
        for artist, (degree, score) in expected.items()
    ]


@pytest.mark.job("resolve_award_credits")
def test_links_reference_catalogue_artists_and_include_all_exact_matches(
    result, folder
):
    artists = set(query_artist_keys(TRACK_ARTIST_BRIDGE, folder))
    links = result.to_pandas()
    assert set(links.artist_key) <= artists
    assert not links.duplicated(["award_src_row", "artist_key"]).any()
    assert links.confidence.between(0, 1, inclusive="right").all()
    credits = to_sorted_tuples(
        run_duckdb(f"SELECT src_row, artist_key FROM ({CLEAN_AWARDS})", folder)
    )
    exact_matches = links[links.confidence == 1]
    assert set(zip(exact_matches.award_src_row, exact_matches.artist_key)) == {
        link for link in credits if link[1] in artists
    }


def run_credit_resolution(
    spark, tmp_path, catalogue: list[str], credits: list[str | None]
) -> list:
    tracks = [
        {"src_row": row_id, "track_id": f"t{row_id}", "artists": name}
        for row_id, name in enumerate(catalogue)
    ]
    awards = [
        {"src_row": row_id, "artist": credit, "title": str(row_id)}
        for row_id, credit in enumerate(credits)
    ]
    return queries.resolve_award_credits(
        spark, write_data_folder(tmp_path, tracks_raw=tracks, awards_raw=awards)
    ).collect()


def test_credits_resolve_to_expected_artists(spark, tmp_path):
    catalogue = [
        "Ada Lane;Bo Reed",
        "Ada Lane & The Moss Choir",
        "Zoë O'Hara",
        "Cy Moss, Jr.",
        "Cy Moss",
        "Salt, Ash & Rain",
    ]
    expected = {
        "ADA  LANE": {("ada lane", "exact")},
        "Ada Lane & The Moss Choir": {("ada lane & the moss choir", "exact")},
        "Ada Lane and the Moss Choir": {("ada lane & the moss choir", "variant")},
        "Ada Lane (feat. Bo Reed)": {("ada lane", "exact"), ("bo reed", "exact")},
        "Salt, Ash & Rain With Cy Moss, Jr.": {
            ("salt, ash & rain", "exact"),
            ("cy moss, jr.", "exact"),
        },
        "The Zoe OHara;Ada Lame": {("zoë o'hara", "variant"), ("ada lane", "typo")},
        "Bo Reed / Bo-Reed": {("bo reed", "exact")},
        **{
            credit: set()
            for credit in ("(Assorted Performers)", "Bo Rod", " & ", ";", "", None)
        },
    }
    links = run_credit_resolution(spark, tmp_path, catalogue, list(expected))
    for row_id, (credit, artists) in enumerate(expected.items()):
        assert {
            (link.artist_key, link.method)
            for link in links
            if link.award_src_row == row_id
        } == artists, credit
    methods_by_confidence = [
        link.method for link in sorted(links, key=lambda link: -link.confidence)
    ]
    assert methods_by_confidence == sorted(
        methods_by_confidence, key=["exact", "variant", "typo"].index
    )


def test_resolves_long_names_overlapping_names_and_long_credits(spark, tmp_path):
    credited_artists = [
        f"{first} {last}"
        for first in ("ida", "jon", "kim", "lev", "max")
        for last in "abcdefgh"
    ]
    catalogue = [
        "ash, birch, cedar & dale",
        "eve park",
        "birch",
        "ada lane & bo reed",
        "bo reed & cy moss",
        "cy moss",
    ]
    expected = {
        "Ash, Birch, Cedar & Dale Featuring Eve Park": {
            "ash, birch, cedar & dale",
            "eve park",
        },
        "Ada Lane & Bo Reed & Cy Moss": {"ada lane & bo reed", "cy moss"},
        ", ".join(credited_artists): set(credited_artists),
    }
    links = run_credit_resolution(
        spark, tmp_path, catalogue + credited_artists, list(expected)
    )
    for row_id, artists in enumerate(expected.values()):
        assert {
            link.artist_key for link in links if link.award_src_row == row_id
        } == artists


def test_credit_resolution_precision_and_recall_on_noisy_credits(spark, tmp_path):
    rng = random.Random(4)

    def generate_word() -> str:
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(3)
        ).title()

    def perturb_name(name: str) -> str:
        spellings = [
            name,
            name.upper(),
            f"The {name}",
            name.replace(" ", "-"),
            name.replace("o", "ö"),
        ]
        return rng.choice([*spellings, add_typos(name, 1, rng, "aekt")])

    names = [f"{generate_word()} {generate_word()}" for _ in range(1200)]
    catalogue = names[:1000]
    artist_groups = [rng.sample(names, rng.choice([1, 1, 2, 3])) for _ in range(400)]
    credits = [
        rng.choice([" & ", " Featuring ", ";", ", ", " With "]).join(
            map(perturb_name, group)
        )
        for group in artist_groups
    ]
    expected = {
        (row_id, name.lower())
        for row_id, group in enumerate(artist_groups)
        for name in group
        if name in catalogue
    }
    actual = {
        (link.award_src_row, link.artist_key)
        for link in run_credit_resolution(spark, tmp_path, catalogue, credits)
    }
    assert len(actual & expected) >= 0.98 * max(len(actual), len(expected))
