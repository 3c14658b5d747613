"""Recovery drill: run the ingest in short sessions that are cut off, then resumed.

A few sessions process some micro-batches each and are then stopped the hard way: right
after a batch's tables are written and before Spark commits the batch. The next session
restarts from the same checkpoint, replays the uncommitted batch (rewriting the same
partitions) and goes on. The last session drains the topic, which may have grown long meanwhile, so it can take
larger batches; the tables must then equal those of one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from clientpulse.streaming.ingest import IngestTables, run_available_now


class IngestInterrupted(RuntimeError):
    """Raised inside a micro-batch to cut a session off before its commit."""


def run_with_interruptions(
    make_records: Callable[[], DataFrame],
    tables: IngestTables,
    batches_per_session: int = 2,
    interruptions: int = 3,
    make_backlog: Callable[[], DataFrame] | None = None,
) -> int:
    """Cut off up to `interruptions` sessions, then run to the end; return how many were cut off.

    `make_records` builds a fresh streaming DataFrame of topic records for each session
    (a file topic read one file per trigger, or Kafka with a per-trigger cap). `make_backlog` builds
    that of the last session, if it should read the same topic with another cap or none.
    """
    for interrupted in range(interruptions):
        done_in_session: list[int] = []

        def cut_off(batch_id: int) -> None:
            done_in_session.append(batch_id)
            if len(done_in_session) >= batches_per_session:
                raise IngestInterrupted(f"session cut off after batch {batch_id}")

        try:
            run_available_now(make_records(), tables, after_write=cut_off)
            return interrupted
        except Exception as e:  # the query surfaces the interruption wrapped in its own error
            if "session cut off" not in str(e):
                raise
    run_available_now((make_backlog or make_records)(), tables)
    return interruptions
