"""The enrollment snapshot: the cleaned table every report reads.

A refresh writes the new cleaned table as a whole into a new folder under
its version (named after the export it came from) and only then appends a
commit record naming it. Readers follow the newest record, so they see
either the previous snapshot or the new one, never a half-written table, and
no write ever removes a previous version. Publishing the same export again
writes the same rows to a new folder and makes that one current (a refresh
skips this when the export is already current). Old folders are left in
place for the operator to expire.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from enrollview.sources.commits import append_commit, last_commit, new_attempt

COMMITS = "commits"
VERSIONS = "versions"


def version_name(archive_name: str, exported_at, inputs: str = "") -> str:
    """A version's folder name; ``inputs`` stands for all else that its rows depend on."""
    stamp = exported_at.strftime("%Y%m%dT%H%M%S") if exported_at is not None else "undated"
    digest = hashlib.sha256(inputs.encode()).hexdigest()[:16]
    return f"{stamp}-{digest}-{re.sub(r'[^A-Za-z0-9._-]', '_', archive_name)}"


class SnapshotStore:
    """Versioned snapshot folders under ``root`` with a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folder(self, version: str, attempt: str) -> str:
        return f"{self.root}/{VERSIONS}/{version}/{attempt}"

    def _current(self):
        return last_commit(self.spark, f"{self.root}/{COMMITS}").first()

    def current_version(self) -> str | None:
        record = self._current()
        return None if record is None else record["label"]

    def read(self, version: str | None = None) -> DataFrame | None:
        """The current table; with a ``version``, only if that is the current one."""
        record = self._current()
        return None if record is None or version not in (None, record["label"]) else self.spark.read.parquet(self._folder(record["label"], record["attempt"]))

    def publish(self, cleaned: DataFrame, version: str) -> DataFrame:
        """Write ``cleaned`` as version ``version`` and make it current."""
        attempt = new_attempt()
        folder = self._folder(version, attempt)
        cleaned.write.mode("errorifexists").parquet(folder)
        append_commit(self.spark, f"{self.root}/{COMMITS}", attempt, label=version)
        return self.spark.read.parquet(folder)
