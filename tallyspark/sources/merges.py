"""Merges of small load folders into larger files, while readers and loads carry on.

A merge writes its files under `<table>/_merges/run-<id>/`, where plain listings
don't look, and then commits one small record, `<table>/_merges/<number>.json`,
that names the new folders and those they replace. Readers resolve a table
through these records: before the commit they see the old folders, after it the
new ones, never both. A merge that stops part-way has no record and never counts.

Replaced files stay, since readers that listed them may still be at work.
`replaced_folders` names them for whoever cleans the warehouse; remove their part
files only, as the empty folders still tell which batches are loaded.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyspark.session import commit_text, list_folder, read_text

MERGES = "_merges"


@dataclass(frozen=True)
class Merge:
    """Merged folders that are written but not yet committed; all folders are relative to the table."""

    table: str
    number: int
    written: list[str]
    replaced: list[str]

    def commit(self, spark: SparkSession) -> None:
        """Let the merged folders take the place of the old ones, at once; fails if another merge came first."""
        record = json.dumps({"written": self.written, "replaced": self.replaced})
        if not commit_text(spark, os.path.join(self.table, MERGES, f"{self.number:08d}.json"), record):
            raise RuntimeError(f"another merge of {self.table} was committed meanwhile; this one changed nothing")


def committed(spark: SparkSession, table: str) -> list[dict[str, list[str]]]:
    """The records of all merges of a table, oldest first."""
    files = [f.name for f in list_folder(spark, os.path.join(table, MERGES)) if f.name.endswith(".json") and f.name[0] not in "._"]
    return [json.loads(read_text(spark, os.path.join(table, MERGES, name))) for name in sorted(files)]


def replaced_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders whose rows have moved into merged files."""
    return [os.path.join(table, name) for merge in committed(spark, table) for name in merge["replaced"]]


def live_paths(spark: SparkSession, table: str) -> list[str]:
    """The paths that hold every row of a table once; the table itself if nothing was merged."""
    merges = committed(spark, table)
    if not merges:
        return [table]
    replaced = {name for merge in merges for name in merge["replaced"]}
    own = [f.name for f in list_folder(spark, table) if f.name[0] not in "._"]
    written = [name for merge in merges for name in merge["written"]]
    return [os.path.join(table, name) for name in own + written if name not in replaced]
