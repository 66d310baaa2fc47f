"""Checkpoint completed steps so that a restarted job resumes where it stopped."""

import json
import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillbook.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed step, and the delay between attempts."""

    times: int = 2
    pause_seconds: float = 0.0

    def attempt(self, action: Callable[[], object]) -> None:
        """Run `action`, which must be idempotent, and re-raise its error once retries are exhausted."""
        for retries_left in range(self.times, -1, -1):
            try:
                action()
                return
            except Exception:
                if not retries_left:
                    raise
                log.warning("a step failed, %d more tries", retries_left, exc_info=True)
                time.sleep(self.pause_seconds)


class Progress:
    """Tracks completed steps with one marker file each. A marker is written only after its step succeeds."""

    def __init__(
        self, spark: SparkSession, run_dir: str, retries: RetryPolicy = RetryPolicy()
    ):
        self.spark = spark
        self.folder = run_dir
        self.retries = retries

    @classmethod
    def of_run(
        cls,
        spark: SparkSession,
        checkpoint_dir: str,
        settings: Mapping[str, str],
        retries: RetryPolicy,
        resume: bool,
    ) -> "Progress":
        """Resume the latest run if `resume` is set and it is incomplete with the same settings, or start a new one."""
        run_ids = files.list_names(spark, checkpoint_dir)
        if run_ids and resume:
            latest = cls(spark, f"{checkpoint_dir}/{run_ids[-1]}", retries)
            if not latest.is_done("run") and latest._settings() == settings:
                return latest
        run_dir = f"{checkpoint_dir}/{int(run_ids[-1]) + 1 if run_ids else 1:08d}"
        files.write_text_atomic(spark, f"{run_dir}/settings.json", json.dumps(settings))
        return cls(spark, run_dir, retries)

    def is_done(self, step: str) -> bool:
        """Return whether `step` has completed."""
        return files.exists(self.spark, f"{self.folder}/{step}.done")

    def mark_done(self, step: str) -> None:
        """Record that `step` has completed."""
        if not self.is_done(step):
            files.write_text_atomic(self.spark, f"{self.folder}/{step}.done")
            log.info("%s: finished", step)

    def run(self, step: str, action: Callable[[], object]) -> None:
        """Run `action`, which must be idempotent, unless `step` has already completed."""
        if self.is_done(step):
            log.info("%s: already finished", step)
            return
        self.retries.attempt(action)
        self.mark_done(step)

    def close(self) -> None:
        """Mark the run as complete, so that the next one starts from its first step."""
        self.mark_done("run")

    def _settings(self) -> dict | None:
        path = f"{self.folder}/settings.json"
        return (
            json.loads(files.read_text_file(self.spark, path))
            if files.exists(self.spark, path)
            else None
        )
