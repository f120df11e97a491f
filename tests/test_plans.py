"""Test the physical plan properties that jobs need in order to scale. These checks do not depend on the data."""

from __future__ import annotations

import re

import pytest

from laurelbeat.cli import discover_jobs
from laurelbeat.plans.etl.views import read_merged
from tests.support import LARGE_DATA_CONF, settings


@pytest.fixture
def plan(spark, folders, capsys):
    def explain(job) -> str:
        with settings(
            spark, {**LARGE_DATA_CONF, "spark.sql.maxMetadataStringLength": "1000"}
        ):
            job(spark, folders["sample"]).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    ["popularity_box", "popularity_histogram", "top_genres", "join_fanout_audit"],
)
def test_global_aggregate_is_added_without_cross_join(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan(discover_jobs()[name]))


def test_report_uses_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan(discover_jobs()["top_winning_categories"])
    assert "EqualTo(is_winner,true)" in plan_text
    expected_schemas = {
        "award_id:bigint,is_winner:boolean",
        "award_id:bigint,category:string",
    }
    assert set(re.findall("ReadSchema: struct<(.*)>", plan_text)) == expected_schemas


def test_inline_cleaning_prunes_unused_columns(plan):
    plan_text = plan(discover_jobs()["status_report_from_raw"])
    assert (
        "ReadSchema: struct<src_row:bigint,track_id:string,artists:string,popularity:int>"
        in plan_text
    )


def test_large_join_broadcasts_only_hot_keys(plan):
    broadcast_inputs = re.findall(r"BroadcastExchange.*\n\W*(\w+)", plan(read_merged))
    assert set(broadcast_inputs) == {"LocalTableScan"}


def test_facts_are_not_shuffled_or_sorted_after_join_fanout(plan):
    after_join, join, _ = plan(discover_jobs()["build_fact_music"]).partition(
        "Join [artist_primary"
    )
    assert join and not re.search(r"Exchange|Sort |Window", after_join)


def test_correlations_do_not_explode_input_rows(plan):
    plan_text = plan(discover_jobs()["correlation_ranking"])
    assert "Generate" not in plan_text[plan_text.index("MapInArrow") :]


def test_subtotals_use_preaggregated_facts(plan):
    nodes = re.findall(
        r"Expand \[.*|Exchange", plan(discover_jobs()["genre_decade_totals"])
    )
    plan_shape = [node.count("[") - 2 if node != "Exchange" else node for node in nodes]
    assert plan_shape[:5] == ["Exchange", "Exchange", 4, "Exchange", 2]


def test_profiling_shares_scans_of_raw_tracks(spark, folders, monkeypatch):
    writer_cls = type(spark.range(0).write)
    track_scan_flags = []
    original_parquet = writer_cls.parquet

    def spy_parquet(self, *args, **kwargs):
        track_scan_flags.append(
            any("tracks_raw" in path for path in self._df.inputFiles())
        )
        original_parquet(self, *args, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", spy_parquet)
    discover_jobs()["profile_raw_inputs"](spark, folders["odd"])
    assert 0 < sum(track_scan_flags) <= 8
