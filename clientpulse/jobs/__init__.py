"""Entry points over the stored tables: each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` holds one `<table>.parquet` per table (post_messages, post_archive,
device_counts, device_lang_counts, lang_names). Parameters that the analyses take
(stop times, intervals, k) get defaults derived from the data: the stop is the newest
stamp of the log read, and sliding frames cover the whole log, 30 s apart.
Jobs that write tables write them under a new folder inside the session's shared
`spark.checkpoint.dir` and return what they read back.
"""
