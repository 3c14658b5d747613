"""Entry points of the count-log analyses: trailing intervals, sliding frames and log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientpulse.functions.platforms import ANDROID
from clientpulse.jobs.common import chosen_stop, default_grid, typed_device_log, typed_lang_log
from clientpulse.operators import typed as typed_ops
from clientpulse.operators.trailing import DEFAULT_INTERVAL, trailing_rows
from clientpulse.plans import batch_log, frames, logs, trailing
from clientpulse.session import use_utc
from clientpulse.sources import tables

# --- trailing interval before `stop` (by default the newest stamp) -------------------------


def device_totals(spark: SparkSession, data_dir: str, stop=None, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """Android, iPhone and iPad posts in the 15 minutes before the newest stamp."""
    typed = typed_device_log(spark, data_dir)
    return trailing.device_totals(typed, chosen_stop(typed, stop), interval)


def devices_in_use(spark: SparkSession, data_dir: str, stop=None, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """Posts of every client in the 15 minutes before the newest stamp."""
    typed = typed_device_log(spark, data_dir)
    return trailing.devices_in_use(typed, chosen_stop(typed, stop), interval)


def top_languages_for_device(
    spark: SparkSession, data_dir: str, stop=None, interval: int = DEFAULT_INTERVAL, device: str = ANDROID, k: int = 10, match: str = "contains"
) -> DataFrame:
    """The ten leading languages of the Android client (substring match) in the trailing 15 minutes."""
    typed = typed_lang_log(spark, data_dir)
    return trailing.top_languages_for_device(typed, device, chosen_stop(typed, stop), interval, k, match)


def top_languages_suffix2(
    spark: SparkSession, data_dir: str, stop=None, interval: int = DEFAULT_INTERVAL, device: str = ANDROID, k: int = 10, match: str = "contains"
) -> DataFrame:
    """As top_languages_for_device, with the language read as the key's last two characters."""
    typed = typed_lang_log(spark, data_dir, lang_mode="suffix2")
    return trailing.top_languages_for_device(typed, device, chosen_stop(typed, stop), interval, k, match)


def leaderboard_with_language_names(
    spark: SparkSession, data_dir: str, stop=None, interval: int = DEFAULT_INTERVAL, device: str = ANDROID, k: int = 10, match: str = "contains"
) -> DataFrame:
    """The Android top-ten languages labelled with display names."""
    typed = typed_lang_log(spark, data_dir)
    board = trailing.top_languages_for_device(typed, device, chosen_stop(typed, stop), interval, k, match)
    names = tables.lang_names(spark, data_dir)
    return trailing.leaderboard_with_language_names(board, names)


def language_totals_all_devices(
    spark: SparkSession, data_dir: str, stop=None, interval: int = DEFAULT_INTERVAL
) -> DataFrame:
    """Posts per language over all clients in the trailing 15 minutes."""
    typed = typed_lang_log(spark, data_dir)
    return trailing.language_totals_all_devices(typed, chosen_stop(typed, stop), interval)


def language_mix_per_device(
    spark: SparkSession, data_dir: str, stop=None, interval: int = DEFAULT_INTERVAL
) -> DataFrame:
    """Per tracked client, each language's posts and share in the trailing 15 minutes."""
    typed = typed_lang_log(spark, data_dir)
    return trailing.language_mix_per_device(typed, chosen_stop(typed, stop), interval)


def ios_android_share(spark: SparkSession, data_dir: str, stop=None, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """iOS and Android posts and shares in the trailing 15 minutes."""
    typed = typed_device_log(spark, data_dir)
    return trailing.ios_android_share(typed, chosen_stop(typed, stop), interval)


def top_languages_per_platform(
    spark: SparkSession, data_dir: str, stop=None, interval: int = DEFAULT_INTERVAL
) -> DataFrame:
    """The ten leading languages of iOS and of Android posts in the trailing 15 minutes."""
    typed = typed_lang_log(spark, data_dir)
    return trailing.top_languages_per_platform(typed, chosen_stop(typed, stop), interval)


def leading_language_per_platform(
    spark: SparkSession, data_dir: str, stop=None, interval: int = DEFAULT_INTERVAL
) -> DataFrame:
    """The language with most iOS posts and the one with most Android posts."""
    typed = typed_lang_log(spark, data_dir)
    return trailing.leading_language_per_platform(typed, chosen_stop(typed, stop), interval)


def trailing_window_counts(
    spark: SparkSession, data_dir: str, stop=None, interval: int = DEFAULT_INTERVAL
) -> DataFrame:
    """Device-count rows stamped in the 15 minutes before the newest stamp (pruned read)."""
    typed = typed_device_log(spark, data_dir)
    return trailing_rows(typed, chosen_stop(typed, stop), interval).select("device", "n", "calc_time", "day", "hour")


# --- sliding frames over the whole log, 30 s apart -----------------------------------------


def device_trend_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 15-minute totals of the tracked clients at every stop 30 s apart."""
    typed = typed_device_log(spark, data_dir)
    return frames.device_trend_frames(typed, *default_grid(typed))


def recent_device_history(spark: SparkSession, data_dir: str, stop=None) -> DataFrame:
    """The last ten trailing totals of Android, iPhone and iPad, zero where none."""
    typed = typed_device_log(spark, data_dir)
    return frames.recent_device_history(typed, chosen_stop(typed, stop))


def language_leaderboard_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ten languages per tracked client at every stop 30 s apart."""
    typed = typed_lang_log(spark, data_dir)
    return frames.language_leaderboard_frames(typed, *default_grid(typed))


def platform_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """iOS and Android totals and shares at every stop 30 s apart."""
    typed = typed_device_log(spark, data_dir)
    return frames.platform_share_trend(typed, *default_grid(typed))


def leading_language_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading iOS and Android language at every stop 30 s apart."""
    typed = typed_lang_log(spark, data_dir)
    return frames.leading_language_trend(typed, *default_grid(typed))


def top_devices_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest clients at every stop 30 s apart."""
    typed = typed_device_log(spark, data_dir)
    return frames.top_devices_frames(typed, *default_grid(typed))


# --- whole-log reports ---------------------------------------------------------------------


def typed_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device-count log with a 64-bit count and a parsed stamp."""
    return typed_device_log(spark, data_dir)


def typed_device_lang_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device-language log with the key split into client and whole language code."""
    use_utc(spark)
    return typed_ops.typed_device_lang_counts(tables.device_lang_count_log(spark, data_dir))


def bad_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-log rows whose count does not read as a number."""
    return typed_ops.bad_count_rows(tables.device_count_log(spark, data_dir), tables.device_lang_count_log(spark, data_dir))


def device_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client of the device log with first and last stamp, rows, total and unreadable counts."""
    return logs.device_catalog(typed_device_log(spark, data_dir))


def hourly_language_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored hour, client and language: posts and rows of the device-language log."""
    return logs.hourly_language_rollup(typed_lang_log(spark, data_dir).drop("key"))


def daily_device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and client: total, busiest stamp and active stamps."""
    return logs.daily_device_summary(typed_device_log(spark, data_dir))


def reconcile_archive_and_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: archived posts against both count logs, flagged where they differ."""
    return logs.reconcile_archive_and_counts(
        tables.archive(spark, data_dir), typed_device_log(spark, data_dir), typed_lang_log(spark, data_dir)
    )


def reconcile_lang_and_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stamp and client: device count against summed language counts."""
    return logs.reconcile_lang_and_device_counts(typed_device_log(spark, data_dir), typed_lang_log(spark, data_dir))




def count_log_write_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, how long after each bucket's end its count rows were written."""
    use_utc(spark)
    return batch_log.write_delay(batch_log.typed_batch_counts(tables.read_table(spark, data_dir, tables.BATCH_COUNTS)))


def device_growth_between_windows(
    spark: SparkSession, data_dir: str, stop=None, interval: int = DEFAULT_INTERVAL
) -> DataFrame:
    """Per client: trailing 15-minute posts against the 15 minutes before."""
    typed = typed_device_log(spark, data_dir)
    return trailing.device_growth_between_windows(typed, chosen_stop(typed, stop), interval)
