"""Which files make up the tables of an ingest: a versioned list that readers follow.

Tables that grow for months must not be listed folder by folder on every read, and maintenance must be able to change
several tables at once while batches keep coming. So each batch notes the folders that it wrote once all its
tables are complete, and maintenance jobs publish a new version of the whole list. A version appears by one rename. It covers
all batches up to a number; later ones are added to it on reading. A reader sees each row once at any moment: files that a
version no longer names stay in place, so reads that began earlier go on, and deleting them is left to the operator.

One maintenance job may run at a time.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from clientpulse.sources.files import CSV_READ_OPTIONS, list_names, read_text, rename_path, write_text

#: Batches whose notes share a folder.
NOTES_PER_FOLDER = 1000
#: Folder of the parts that maintenance jobs write, beside the tables.
PARTS = "parts"


@dataclass
class Version:
    """A state of all tables: for each table and day, the folders that hold its rows, relative to the root."""

    number: int = 0
    through: int = -1
    tables: dict[str, dict[str, list[str]]] = field(default_factory=dict)

    def add(self, table: str, folder: str) -> None:
        day = next(step for step in folder.split("/") if step.startswith("day="))
        self.tables.setdefault(table, {}).setdefault(day[4:], []).append(folder)

    def folders(self, table: str) -> list[str]:
        return [folder for day in self.tables.get(table, {}).values() for folder in day]


def is_part(folder: str) -> bool:
    """Whether a folder was written by maintenance, not by a batch."""
    return folder.startswith(f"{PARTS}/")


class TableVersions:
    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root.rstrip("/")
        self._notes, self._versions = f"{self._root}/_batches", f"{self._root}/_versions"

    def exist(self) -> bool:
        """False for tables written before versions were kept: those are read as whole folders."""
        return bool(list_names(self._spark, self._notes))

    def note_batch(self, batch: int, folders: dict[str, list[str]]) -> None:
        """Make a complete batch visible: for each table, its `day=.../hour=...` folders.

        A replayed batch writes the same folders again, so its first note stays.
        """
        named = [f"{table}/{folder}/batch={batch}" for table, found in folders.items() for folder in found]
        group, name = f"{self._notes}/{batch // NOTES_PER_FOLDER:09d}", f"{batch}.json"
        if name not in list_names(self._spark, group):
            self._put(group, name, {"batch": batch, "folders": named})

    def newest(self) -> Version:
        """The newest version with all batches noted since."""
        version = Version()
        if numbers := sorted(int(name[:-5]) for name in list_names(self._spark, self._versions) if name[0].isdigit()):
            version = Version(**json.loads(read_text(self._spark, f"{self._versions}/{numbers[-1]:012d}.json")))
        first = f"{(version.through + 1) // NOTES_PER_FOLDER:09d}"
        groups = [f"{self._notes}/{name}" for name in list_names(self._spark, self._notes) if name >= first]
        if groups:
            notes = self._spark.read.schema("batch BIGINT, folders ARRAY<STRING>").json(groups)
            for batch, folders in sorted(notes.where(notes.batch > version.through).collect()):
                version.through = batch
                for folder in folders:
                    version.add(folder.split("/")[0], folder)
        return version

    def publish(self, version: Version) -> None:
        """Put a changed list in the place of the one that it was made from."""
        name = f"{version.number + 1:012d}.json"
        if name in list_names(self._spark, self._versions):
            raise RuntimeError("another maintenance job changed the tables meanwhile; run this one again")
        self._put(self._versions, name, {"number": version.number + 1, "through": version.through, "tables": version.tables})

    def replaced(self) -> list[str]:
        """Folders of batches that the newest version no longer names; no read that begins now needs them."""
        groups = [f"{self._notes}/{name}" for name in list_names(self._spark, self._notes)]
        version = self.newest()
        used = {folder for table in version.tables for folder in version.folders(table)}
        notes = self._spark.read.schema("batch BIGINT, folders ARRAY<STRING>").json(groups) if groups else None
        return sorted({f for row in notes.toLocalIterator() for f in row["folders"]} - used) if notes else []

    def _put(self, folder: str, name: str, content: dict) -> None:
        """Write a small file under another name, hidden from readers, and rename it."""
        unfinished = f"{folder}/_{uuid.uuid4().hex}"
        write_text(self._spark, unfinished, json.dumps(content))
        rename_path(self._spark, unfinished, f"{folder}/{name}")

    def read(self, folders: list[str], schema: str, fmt: str = "parquet") -> DataFrame:
        """The rows of some folders of one table, with `day` and `hour`."""
        spark, parts = self._spark, []
        wanted = spark.createDataFrame([], f"{schema}, day STRING, hour STRING")
        for of_maintenance, column in ((False, "batch BIGINT"), (True, "part STRING")):
            chosen = [f"{self._root}/{folder}" for folder in folders if is_part(folder) == of_maintenance]
            if chosen:
                base = chosen[0][: chosen[0].index("/part=" if of_maintenance else "/day=", len(self._root))]
                r = spark.read.schema(f"{schema}, day STRING, hour STRING, {column}").option("basePath", base)
                rows = r.options(**CSV_READ_OPTIONS).csv(chosen) if fmt == "csv" else r.parquet(*chosen)
                parts.append(rows.select(wanted.columns))
        return parts[0].unionAll(parts[1]) if len(parts) == 2 else (parts or [wanted])[0]
