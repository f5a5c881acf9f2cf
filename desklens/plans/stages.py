"""Track the completed stages of a long-running job so it can resume after an interruption."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from desklens.sources.filesystem import join_path, list_names, read_json, write_json


@dataclass(frozen=True)
class StageLog:
    """A log of stage start and finish events, stored under ``<folder>/_stages``."""

    spark: SparkSession
    folder: str

    def run(
        self,
        stage: str,
        inputs: dict,
        stage_fn: Callable[[], object],
        redo: bool = False,
    ) -> None:
        """Run a stage unless its last run finished on the same ``inputs``. ``redo`` forces a run."""
        if redo or self.finished_on(stage) != inputs:
            self._record(stage, {"state": "started", "inputs": inputs})
            stage_fn()
            self._record(stage, {"state": "finished", "inputs": inputs})

    def finished_on(self, stage: str) -> dict | None:
        """Return the inputs of the stage's last run if it finished, otherwise None."""
        log_dir = join_path(self.folder, "_stages", stage)
        entry_files = [
            name for name in list_names(self.spark, log_dir) if name.endswith(".json")
        ]
        last_entry = (
            read_json(self.spark, join_path(log_dir, entry_files[-1]))
            if entry_files
            else {}
        )
        return (
            last_entry.get("inputs") if last_entry.get("state") == "finished" else None
        )

    def _record(self, stage: str, entry: dict) -> None:
        path = join_path(self.folder, "_stages", stage, f"{time.time_ns()}.json")
        write_json(self.spark, path, entry)
