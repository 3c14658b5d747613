"""Honour deletion notices: take withdrawn posts out of the archive and both count tables of an ingest.

With `IngestTables(notices=True)` the ingest keeps all notices it reads, and who wrote each archived post. A notice withdraws the post
it names and every post of the user it names, whether they came before or after it. All tables change at once, with a new
version of the file lists. As all notices ever read are applied each time, a withdrawn post that is delivered again goes with the
next run, and a run that finds nothing new changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientpulse.functions.times import bucket_end, day_of, stamp_from_millis
from clientpulse.operators.counting import device_counts_30s, device_lang_counts_30s
from clientpulse.sources.versions import TableVersions
from clientpulse.streaming.ingest import IngestTables, final_folders, last_committed, stored_counts, stored_schema, typed_counts
from clientpulse.streaming.recovery import replace_days


def withdrawn_posts(posts: DataFrame, notices: DataFrame) -> DataFrame:
    """Those `posts` that notices (`deleted_id`, `deleted_user`) withdraw by their `id` or `user_id`, each delivery with all its columns.

    One pass over the posts answers both questions. Outer joins allow Spark to split the posts of a busy account over several tasks.
    """
    by_post = notices.select(F.col("deleted_id").alias("id")).distinct().withColumn("post_deleted", F.lit(True))
    by_user = notices.select(F.col("deleted_user").alias("user_id")).distinct().withColumn("user_deleted", F.lit(True))
    found = posts.join(by_post, "id", "left").join(by_user, "user_id", "left")
    return found.where("post_deleted OR user_deleted").select(posts.columns)


def apply_deletions(spark: SparkSession, tables: IngestTables) -> int:
    """Take all withdrawn posts out of the tables; returns their number, redeliveries included.

    One search goes through the archive, without its texts; whole posts are read and written again for the days that
    change. Batches that Spark has not committed yet wait for the next run. Counts must be on creation time.
    """
    if not (tables.notices and tables.archive) or tables.time_basis != "event":
        raise ValueError("notices can be applied to an archive that keeps them, with counts by creation time")
    versions = TableVersions(spark, tables.root)
    version, committed = versions.newest(), last_committed(spark, tables)

    def final(table: str, days: list[str] | None = None) -> list[str]:
        held = version.tables.get(table, {})
        return final_folders([f for day in (held if days is None else days) for f in held.get(day, [])], committed)

    def read(table: str, folders: list[str]) -> DataFrame:
        return versions.read(folders, *stored_schema(tables, table))

    archive = read("archive", final("archive"))
    posts = archive.select("id", "user_id", "day", stamp_from_millis("created_ms").alias("created_at"), F.col("source").alias("device"), "lang")
    # Spark knows the size of what is kept, so it shuffles no whole days to take a few posts out of them.
    removed = withdrawn_posts(posts, read("notices", final("notices"))).persist(StorageLevel.DISK_ONLY)
    try:
        found = removed.groupBy("day", day_of(bucket_end("created_at")).alias("counted")).count().collect()
        if not found:
            return 0
        changed, counted = (sorted({row[day] for row in found}) for day in ("day", "counted"))
        folders = final("archive", changed)
        gone = removed.select(F.col("id").alias("gone"), F.col("user_id").alias("author"))
        is_gone = (F.col("id") == F.col("gone")) & F.col("user_id").eqNullSafe(F.col("author"))
        replace_days(spark, tables.root, version, "archive", changed, folders, read("archive", folders).join(gone, is_gone, "left_anti"))
        for table, count in (("device_counts", device_counts_30s), ("device_lang_counts", device_lang_counts_30s)):
            if getattr(tables, table):
                less, folders = count(removed), final(table, counted)
                held = typed_counts(read(table, folders), tables, table)
                keys = [c for c in less.columns if c != "n"]
                left = held.unionByName(less.withColumn("n", -F.col("n"))).groupBy(keys).agg(F.sum("n").alias("n")).where("n <> 0")
                replace_days(spark, tables.root, version, table, counted, folders, stored_counts(left.select(less.columns), tables, table), tables.counts_format)
        versions.publish(version)
        return sum(row["count"] for row in found)
    finally:
        removed.unpersist()
