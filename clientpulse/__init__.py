"""clientpulse: Spark-native analytics of which client applications people post from.

The package decodes raw post messages (from Kafka or from files holding topic records),
cleans their client labels, archives posts by creation day and hour, keeps 30-second
counts per client and per client and language, and answers trailing-window questions
over those counts: client totals, language leaderboards, iOS against Android, and their
sliding trends.

Layout:

* ``functions``  - column expressions (label cleaning, time stamps, composite keys, count parsing)
* ``sources``    - readers and writers of the topic, the archive and the count logs
* ``operators``  - DataFrame -> DataFrame building blocks (decode, count, trailing filter, frames, sketches)
* ``plans``      - end-to-end analyses built from the operators
* ``streaming``  - Structured Streaming ingest and stateful running totals
* ``jobs``       - entry points taking ``(spark, data_dir)`` that read the stored tables and run a plan
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
