"""Checkpoint the completed stages of a batch run so that an interrupted run can resume."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from laurelbeat.sources import files

log = logging.getLogger(__name__)

RowCounts = dict[str, int]


class Stage(NamedTuple):
    """A pipeline step that overwrites its ``outputs`` directories and optionally returns the row counts written."""

    name: str
    outputs: Sequence[str]
    work: Callable[[], RowCounts | None]


class RunCheckpoint:
    """Run state in ``folder``. Resumes the last run if it is unfinished with the same ``inputs``, or starts a new one.

    A completed stage writes a marker file with the run ID to each of its output directories. Overwriting a directory
    also deletes its marker, so partial output and output from another run are never treated as complete.
    """

    def __init__(self, spark: SparkSession, folder: str, inputs: str) -> None:
        self._spark = spark
        self._journal = files.Journal(spark, f"{folder}/_runs")
        self._entry_no, self._run = self._journal.latest()
        if self._run.get("finished", True) or self._run["inputs"] != inputs:
            self._record({"id": uuid.uuid4().hex, "inputs": inputs, "finished": False})

    def complete(self, stage: Stage) -> RowCounts:
        """Run a stage unless it has already completed in this run. Retry once on failure."""
        markers = [f"{output}/_finished-{self._run['id']}" for output in stage.outputs]
        if markers and all(files.exists(self._spark, marker) for marker in markers):
            log.info("Stage %s is already finished", stage.name)
            return json.loads(files.read_text(self._spark, markers[0]))
        try:
            counts = stage.work() or {}
        except Exception:
            log.warning(
                "Stage %s failed and is tried once more", stage.name, exc_info=True
            )
            counts = stage.work() or {}
        for marker in markers:
            files.create_file(self._spark, marker, json.dumps(counts))
        log.info(
            "Stage %s finished%s",
            stage.name,
            f" with row counts {counts}" if counts else "",
        )
        return counts

    def finish(self) -> None:
        """Mark the run as finished so that the next run starts from the first stage."""
        self._record({**self._run, "finished": True})

    def _record(self, run: dict) -> None:
        self._journal.add(self._entry_no + 1, run)
        self._entry_no, self._run = self._entry_no + 1, run
