"""Find topic records that an ingest never read, and add those that the topic still holds.

An ingest that was down for longer than the topic keeps records, or started again from the newest offset, has gaps. With
`IngestTables(offsets=True)` each batch notes which offsets it read, as runs of consecutive ones. All offsets are treated in
blocks of BLOCK_OFFSETS, so a busy topic partition is spread over many tasks; gaps are joined at the edges of blocks at
the end, when only they are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientpulse.operators.decode import posts_from_parsed
from clientpulse.sources.versions import TableVersions
from clientpulse.streaming.ingest import BLOCK_OFFSETS, STORED, IngestTables, notice_rows, offset_runs, parse_batch, reject_rows, table_rows
from clientpulse.streaming.recovery import add_part


def unread_pieces(runs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Offsets of `ranges` that no run holds, as pieces within blocks: kafka_partition, block, first_offset, last_offset.

    `ranges` has the `first` and `last` offset that each kafka_partition should hold.
    """
    blocks = ranges.select("kafka_partition", "first", "last", F.explode(F.sequence(
        F.floor(F.col("first") / BLOCK_OFFSETS), F.floor(F.col("last") / BLOCK_OFFSETS))).alias("block"))
    start = F.greatest("first", F.col("block") * BLOCK_OFFSETS)
    blocks = blocks.select("kafka_partition", "block", start.alias("start"), F.least("last", (F.col("block") + 1) * BLOCK_OFFSETS - 1).alias("end"))
    # An empty run before each block's start lets the gap before its first run be found like the others.
    edges = blocks.select("kafka_partition", "block", (F.col("start") - 1).alias("first_offset"), (F.col("start") - 1).alias("last_offset"))
    read = runs.select("kafka_partition", F.floor(F.col("first_offset") / BLOCK_OFFSETS).alias("block"), "first_offset", "last_offset")
    in_order = Window.partitionBy("kafka_partition", "block").orderBy("first_offset", "last_offset")
    read = edges.unionByName(read).withColumns({"next": F.lead("first_offset").over(in_order), "upto": F.max("last_offset").over(in_order)})
    pieces = read.join(blocks, ["kafka_partition", "block"]).select(
        "kafka_partition", "block", F.greatest(F.col("upto") + 1, "start").alias("first_offset"),
        F.least(F.coalesce(F.col("next") - 1, "end"), "end").alias("last_offset"))
    return pieces.where("first_offset <= last_offset")


def joined_gaps(pieces: DataFrame) -> DataFrame:
    """Pieces that follow each other across blocks as one gap each; `gap_start` is added to the pieces."""
    in_order = Window.partitionBy("kafka_partition").orderBy("first_offset")
    follows = F.coalesce(F.lag("last_offset").over(in_order) == F.col("first_offset") - 1, F.lit(False))
    starts = pieces.withColumn("start", F.when(~follows, F.col("first_offset")))
    return starts.withColumn("gap_start", F.max("start").over(in_order)).drop("start")


def repair_gaps(spark: SparkSession, tables: IngestTables, topic: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add the unread records that `topic` still holds to all tables of an ingest, at once, and report every gap.

    One row per longest run of unread offsets: kafka_partition, first_offset, last_offset, missing, recovered, posts (valid ones
    among the recovered), lost. A run that stops halfway changes nothing; a second run finds only what is lost.
    The ingest must not be running on the same offsets meanwhile.
    """
    versions = TableVersions(spark, tables.root)
    version = versions.newest()
    pieces = joined_gaps(unread_pieces(versions.read(version.folders("offsets"), STORED["offsets"]), ranges)).checkpoint()
    held = topic.withColumn("block", F.floor(F.col("kafka_offset") / BLOCK_OFFSETS))
    inside = F.col("kafka_offset").between(F.col("first_offset"), F.col("last_offset"))
    found = held.join(pieces, ["kafka_partition", "block"]).where(inside).drop("block", "first_offset", "last_offset")
    parsed = parse_batch(found.dropDuplicates(["kafka_partition", "kafka_offset"]), tables).checkpoint()
    counts = parsed.groupBy("kafka_partition", "gap_start").agg(F.count(F.lit(1)).alias("recovered"), F.count_if(F.col("reason").isNull()).alias("posts"))
    gaps = pieces.groupBy("kafka_partition", "gap_start").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
    missing, recovered = F.col("last_offset") - F.col("first_offset") + 1, F.coalesce("recovered", F.lit(0))
    report = gaps.join(counts, ["kafka_partition", "gap_start"], "left").select(
        "kafka_partition", "first_offset", "last_offset", missing.alias("missing"), recovered.alias("recovered"),
        F.coalesce("posts", F.lit(0)).alias("posts"), (missing - recovered).alias("lost"))
    if not parsed.isEmpty():
        for table, (rows, fmt) in table_rows(posts_from_parsed(parsed, keep=("kafka_ts", *tables.post_columns)), tables).items():
            add_part(spark, tables.root, version, table, rows, fmt)
        if tables.rejects:
            add_part(spark, tables.root, version, "rejects", reject_rows(parsed))
        if tables.notices:
            add_part(spark, tables.root, version, "notices", notice_rows(parsed))
        add_part(spark, tables.root, version, "offsets", offset_runs(parsed))
        versions.publish(version)
    return report
