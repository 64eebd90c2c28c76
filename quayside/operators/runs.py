"""Loads with an identity: a load that is repeated after a failure counts once.

A scheduler or a stream repeats a load when it can't tell whether the last attempt
got through.  Such a load has a name, and what it publishes carries it:

* An append first writes its files completely into a folder of its own beside the
  table, then moves them into the table one by one under the load's name.  A
  repeat finds that folder and moves what is left, so no file comes twice and none
  is missing, wherever the first attempt stopped.
* A load that replaces the table's rows names the new version's folder.  Each
  version notes which one it replaced, so a repeat can follow the notes back from
  the table's present version and see whether the load was ever published, even if
  others followed.  A version that is removed leaves its name in the next one's note.

A load that was published leaves a small ``done`` file, which later repeats find
first.  The notes live beside the table's versions and expire with them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import tables
from quayside.session import delete_own_path, path_exists, run_token

BASE_NOTE = "_replaces"


class Run:
    """One named load of one table."""

    def __init__(self, spark: SparkSession, table: str, name: str):
        if not re.fullmatch(r"[A-Za-z0-9.=-]+", name):
            raise ValueError(f"a load's name has letters, digits, '.', '=' and '-' only, not {name!r}")
        self.spark, self.table, self.name = spark, table, name
        self.root = tables.table_location(spark, table).rsplit("/", 1)[0]
        self.folder = f"{self.root}/_runs/{name}"

    def done(self) -> bool:
        """Whether the load was published; an append that stopped halfway is finished first."""
        if path_exists(self.spark, f"{self.folder}/done"):
            return True
        ready = list_paths(self.spark, f"{self.folder}/*/_SUCCESS")
        if ready:
            self._move(ready[0].rsplit("/", 1)[0])
        elif not self._replaced_rows():
            return False
        self.mark_done()
        return True

    def mark_done(self) -> None:
        write_note(self.spark, f"{self.folder}/done", self.name)

    def append(self, rows: DataFrame, bucketing: tuple[int, list[str], list[str]] | None) -> None:
        """Write the rows beside the table, then move their files into it."""
        ready = f"{self.folder}/{run_token()}"
        tables.write_version(rows, ready, bucketing, self.spark, self.table.split(".")[0].strip("`"))
        if not path_exists(self.spark, f"{ready}/_SUCCESS"):
            write_note(self.spark, f"{ready}/_SUCCESS", "")
        self._move(ready)
        self.mark_done()

    def version_path(self) -> str:
        """A fresh folder for a table version that this load publishes."""
        return f"{self.root}/v-{self.name}@{run_token()}"

    def _move(self, ready: str) -> None:
        fs, path = file_system(self.spark, ready)
        target = tables.table_location(self.spark, self.table)
        fs.mkdirs(path(target))
        for source in list_paths(self.spark, f"{ready}/part-*"):
            name = source.rsplit("/", 1)[1].removeprefix("part-")
            if not fs.rename(path(source), path(f"{target}/part-{self.name}-{name}")):
                raise RuntimeError(f"{source} could not be moved into {self.table}")
        self.spark.catalog.refreshTable(self.table)

    def _replaced_rows(self) -> bool:
        """Whether a version of this load is the table's present one or was replaced since."""
        own = list_paths(self.spark, f"{self.root}/v-{self.name}@*")
        at = tables.table_location(self.spark, self.table) if own else None
        while at:
            before, removed = replaced(self.spark, at)
            if any(f"/v-{self.name}@" in version for version in (at, *removed)):
                return True
            at = before
        return False


def replaced(spark: SparkSession, version: str) -> tuple[str | None, list[str]]:
    """The newest stored version that a table version replaced, and the removed ones between them, oldest first."""
    before, *removed = (read_note(spark, f"{version}/{BASE_NOTE}") or "").splitlines() or [None]
    return before, removed


def remove_version(spark: SparkSession, version: str, newer: str) -> None:
    """Remove a version that this run made and ``newer`` replaced; ``newer`` notes what is known of it."""
    before, removed = replaced(spark, version)
    write_note(spark, f"{newer}/{BASE_NOTE}", "\n".join([before or "", *removed, version]))
    delete_own_path(spark, version)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the function that makes its path objects."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern, in order."""
    fs, path = file_system(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(path(pattern)) or [])


def write_note(spark: SparkSession, path: str, text: str) -> None:
    fs, make = file_system(spark, path)
    out = fs.create(make(path), True)
    out.write(bytearray(text.encode()))
    out.close()


def read_note(spark: SparkSession, path: str) -> str | None:
    """A note's text; None if there is none."""
    fs, make = file_system(spark, path)
    if not fs.exists(make(path)):
        return None
    source = fs.open(make(path))
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    source.close()
    return text
