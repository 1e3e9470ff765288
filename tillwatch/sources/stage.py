"""Track the completion of a multi-output pipeline stage with a status file."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, unix_millis, xxhash64

from tillwatch.errors import InputError
from tillwatch.sources import files

_STATUS_FILE = "_status.json"


@dataclass(frozen=True)
class Stage:
    """A job's output directory, read by downstream jobs."""

    spark: SparkSession
    folder: str

    @contextmanager
    def running(self, **details: Any) -> Iterator[None]:
        """Mark the stage unfinished while the block runs, and finished if it succeeds.

        ``details`` records the lineage of the outputs.
        """
        self._write({"finished": False})
        yield
        self._write({"finished": True, "run": uuid.uuid4().hex, "details": details})

    def was_started(self) -> bool:
        """Return whether any job has started writing to this stage."""
        return files.exists(self.spark, files.join(self.folder, _STATUS_FILE))

    def is_finished_with(self, **details: Any) -> bool:
        """Return whether the stage finished with exactly these lineage ``details``."""
        status = self._read()
        return status["finished"] and status["details"] == details

    def require_finished(self) -> dict[str, Any]:
        """Return the status with its ``run`` ID and ``details``. Raise if missing or unfinished."""
        status = self._read()
        if not status["finished"]:
            state = "unfinished" if self.was_started() else "missing"
            raise InputError(
                f"the outputs in {self.folder} are {state}; run their job first"
            )
        return status

    def _read(self) -> dict[str, Any]:
        if not self.was_started():
            return {"finished": False}
        try:
            return json.loads(
                files.read_text(self.spark, files.join(self.folder, _STATUS_FILE))
            )
        except json.JSONDecodeError:
            return {"finished": False}

    def _write(self, status: dict[str, Any]) -> None:
        files.write_text(
            self.spark, files.join(self.folder, _STATUS_FILE), json.dumps(status)
        )


def resolve_completed_stage(spark: SparkSession, path: str, name: str) -> Stage:
    """Return substage ``name`` of the finished stage at ``path``, falling back to that stage."""
    stage = Stage(spark, path)
    stage.require_finished()
    substage = Stage(spark, files.join(path, name))
    return substage if substage.was_started() else stage


def get_lineage(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return an input fingerprint to store in a status file for change detection.

    Stage outputs are identified by run ID. Other inputs are identified by their file paths, sizes
    and modification times, which Spark lists without reading the contents.
    """
    stage = Stage(spark, path)
    if stage.was_started():
        return {"run": stage.require_finished()["run"]}
    if not files.exists(spark, path):
        raise InputError(f"there is no table at {path}")
    listing = spark.read.load(str(path), "binaryFile", recursiveFileLookup=True)
    summary = listing.agg(
        count("*").alias("files"),
        F.sum("length").alias("bytes"),
        F.max(unix_millis("modificationTime")).alias("modified"),
        bit_xor(xxhash64("path", "length", "modificationTime")).alias("digest"),
    )
    return {"location": str(path), **summary.first().asDict()}
