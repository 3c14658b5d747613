"""Keep the tables of a running ingest readable for months: merge the small files of closed days.

Each batch adds a file per hour and table, some 3000 a day. A day is closed once its table holds a later one; its files are
then merged into a few, and a new version of the file lists names these instead. Readers and the ingest go on
meanwhile: late posts for a merged day come in folders of their own, which are added on reading and merged
next time. A run that stops halfway has changed no list, so it can simply be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from clientpulse.sources.files import write_partitioned
from clientpulse.sources.versions import PARTS, TableVersions, is_part
from clientpulse.streaming.ingest import IngestTables, final_folders, last_committed, stored_schema

#: Merged parts of one day; beyond them, late posts lead to the day being merged as a whole.
MOST_PARTS = 8


def _to_merge(folders: list[str]) -> list[str]:
    """Those folders of a closed day that are to be merged."""
    of_batches = [folder for folder in folders if not is_part(folder)]
    if of_batches and len(folders) - len(of_batches) >= MOST_PARTS:
        return folders
    return of_batches


def compact_closed_days(spark: SparkSession, tables: IngestTables) -> dict[str, list[str]]:
    """Merge the files of all closed days in each table of an ingest; returns the days merged per table.

    A batch that Spark has not committed yet waits for the next run, as the ingest may write it again. Merged files stay in place for
    reads that began earlier; `TableVersions.replaced` lists them for clearing up.
    """
    versions = TableVersions(spark, tables.root)
    version, committed, merged = versions.newest(), last_committed(spark, tables), {}
    for table, days in version.tables.items():
        dated = sorted(day for day in days if day.isdigit())
        for day in dated[:-1]:
            if folders := _to_merge(final_folders(days[day], committed)):
                merged.setdefault(table, {})[day] = folders
    for table, days in merged.items():
        schema, fmt = stored_schema(tables, table)
        part = f"{PARTS}/{table}/part={uuid.uuid4().hex}"
        rows = versions.read([folder for folders in days.values() for folder in folders], schema, fmt)
        write_partitioned(rows, f"{tables.root}/{part}", fmt, mode="errorifexists")
        for day, folders in days.items():
            left = [folder for folder in version.tables[table][day] if folder not in folders]
            version.tables[table][day] = [*left, f"{part}/day={day}"]
    if merged:
        versions.publish(version)
    return {table: sorted(days) for table, days in merged.items()}
