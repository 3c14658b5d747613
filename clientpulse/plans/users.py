"""Analyses by people instead of posts: who uses which client, platform and language."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientpulse.functions.platforms import ANDROID_PLATFORM, IOS_PLATFORM, platform_of
from clientpulse.operators.decode import parse_records, posts_from_parsed
from clientpulse.operators.ranking import top_k_per_group
from clientpulse.plans.reference_sql import PARSED_TOPIC_CTE, POSTS_CTE

#: A user's posts are put in order in slices of so much time, as one account may write a third of all posts.
SLICE_MS = 600_000

# A `#` and the run of letters, marks, digits and underscores after it, with a letter among them. None of these nor `&` stands before it.
HASHTAG = r"(?<![\p{L}\p{M}\p{Nd}_&])#(?=[\p{M}\p{Nd}_]*+\p{L})([\p{L}\p{M}\p{Nd}_]++)"


def user_posts(records: DataFrame) -> DataFrame:
    """Valid posts of topic records with their `user_id`, null where none is known."""
    return posts_from_parsed(parse_records(records, users=True), keep=("user_id", "kafka_partition", "kafka_offset", "kafka_ts"))


def by_question(rows: DataFrame, *keep: str) -> DataFrame:
    """Rows of `device` and `lang` once for each question that they answer, as `question` and `name`."""
    platform = platform_of("device")
    answer = lambda question, name: F.struct(F.lit(question).alias("question"), name.alias("name"))
    answers = F.array_compact(F.array(
        answer("device", F.col("device")),
        F.when(platform.isNotNull(), answer("platform", platform)),
        F.when(platform == IOS_PLATFORM, answer("ios_language", F.col("lang"))),
        F.when(platform == ANDROID_PLATFORM, answer("android_language", F.col("lang"))),
    ))
    return rows.select(F.inline(answers), *keep)


def user_report(posts: DataFrame) -> DataFrame:
    """Distinct users and posts per client, per platform, and per language on each platform: question, name, users, posts.

    Posts are first added up per client, language and user, so one scan serves all questions, and the
    rows of a popular client are spread by user.
    """
    per_user = posts.groupBy("device", "lang", "user_id").agg(F.count(F.lit(1)).alias("posts"))
    per_name = by_question(per_user, "user_id", "posts").groupBy("question", "name", "user_id").agg(F.sum("posts").alias("posts"))
    return per_name.groupBy("question", "name").agg(F.count("user_id").alias("users"), F.sum("posts").alias("posts"))


def platform_users_by_country(posts: DataFrame, nations: DataFrame) -> DataFrame:
    """Users per platform and country: platform, country, rank, users, preferring.

    Messages do not say where a user lives, so the user id modulo 25 stands in for it, as a key of `nations`
    (`n_nationkey`, `n_name`). `preferring` users have more distinct posts on this platform than on the other. Ranks
    go by users, then by country. Posts without a user, and users whose country has no name, are left out.
    """
    known = posts.select("user_id", platform_of("device").alias("platform"), "id").where("user_id IS NOT NULL AND platform IS NOT NULL")
    on = lambda platform: F.count_if(F.col("platform") == platform)
    per_user = known.distinct().groupBy("user_id").agg(on(IOS_PLATFORM).alias("ios"), on(ANDROID_PLATFORM).alias("android"))
    side = lambda platform, here, there: F.struct(F.lit(platform).alias("platform"), F.col(here).alias("here"), F.col(there).alias("there"))
    sides = per_user.select(
        F.pmod("user_id", F.lit(25)).alias("n_nationkey"),
        F.inline(F.array(side(IOS_PLATFORM, "ios", "android"), side(ANDROID_PLATFORM, "android", "ios"))),
    ).where("here > 0")
    per_key = sides.groupBy("platform", "n_nationkey").agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("here") > F.col("there")).alias("preferring"))
    names = nations.select(F.col("n_nationkey").cast("bigint").alias("n_nationkey"), F.col("n_name").alias("country")).dropna().distinct()
    found = per_key.join(names, "n_nationkey").groupBy("platform", "country").agg(F.sum("users").alias("users"), F.sum("preferring").alias("preferring"))
    by_users = Window.partitionBy("platform").orderBy(F.desc("users"), "country")
    return found.select("platform", "country", F.row_number().over(by_users).alias("rank"), "users", "preferring")


def client_switches(posts: DataFrame) -> DataFrame:
    """How often users went from one client to another between two posts: from_device, to_device, switches, users.

    A post counts once, as it was first delivered. Each user's posts are compared in slices of time; only the first and
    last of each slice meet across slices, so no task holds all posts of a busy account.
    """
    first = F.min(F.struct("kafka_ts", "kafka_partition", "kafka_offset", "created_ms", "user_id", "device")).alias("first")
    once = posts.groupBy("id").agg(first).select("id", "first.created_ms", "first.user_id", "first.device").where("user_id IS NOT NULL")
    order = ("created_ms", "id")
    in_slice = Window.partitionBy("user_id", F.floor(F.col("created_ms") / SLICE_MS)).orderBy(*order)
    steps = once.select("user_id", *order, "device", F.lag("device").over(in_slice).alias("before"), F.lead("device").over(in_slice).alias("after"))
    ends = steps.where("before IS NULL OR after IS NULL")
    across = ends.withColumn("last", F.lag("device").over(Window.partitionBy("user_id").orderBy(*order))).where("before IS NULL")
    moves = steps.select("user_id", F.col("before").alias("from_device"), F.col("device").alias("to_device")).unionAll(across.select("user_id", "last", "device"))
    per_user = moves.where("from_device <> to_device").groupBy("from_device", "to_device", "user_id").agg(F.count(F.lit(1)).alias("switches"))
    return per_user.groupBy("from_device", "to_device").agg(F.sum("switches").alias("switches"), F.count(F.lit(1)).alias("users"))


def trending_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """The `k` hashtags that most users wrote in each hour of creation: day, hour, rank, tag, users, posts.

    Upper and lower case are one tag. Posts are distinct ids, those without a known user included. Ties go
    to the tag with more posts, then to the first by code points.
    """
    tags = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(HASHTAG), F.lit(1)), F.lower))
    written = posts.where(F.col("text").contains("#")).select("day", "hour", "id", "user_id", F.explode(tags).alias("tag"))
    counts = written.groupBy("day", "hour", "tag").agg(F.count_distinct("user_id").alias("users"), F.count_distinct("id").alias("posts"))
    order = F.struct(-F.col("posts"), "tag").alias("order")
    best = top_k_per_group(counts.select("*", order), ["day", "hour"], "order", k, total="users")
    return best.select("day", "hour", "rank", "tag", "users", "posts")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

QUESTIONS_CTE = """answers AS (
  SELECT 'device' AS question, device AS name, a.* FROM asked a
  UNION ALL SELECT 'platform', CASE WHEN device = 'Twitter for Android' THEN 'Android' ELSE 'iOS' END, a.* FROM asked a
    WHERE device IN ('Twitter for Android', 'Twitter for iPhone', 'Twitter for iPad')
  UNION ALL SELECT 'ios_language', lang, a.* FROM asked a WHERE device IN ('Twitter for iPhone', 'Twitter for iPad')
  UNION ALL SELECT 'android_language', lang, a.* FROM asked a WHERE device = 'Twitter for Android')"""

USER_POSTS_CTE = f"""{PARSED_TOPIC_CTE}, {POSTS_CTE},
user_posts AS (SELECT *, CASE WHEN json_type(value, '$.user.id') IN ('BIGINT', 'UBIGINT')
                              THEN TRY_CAST(json_extract_string(value, '$.user.id') AS BIGINT) END AS user_id FROM posts)"""

USER_REPORT_SQL = f"""WITH {USER_POSTS_CTE},
asked AS (SELECT device, lang, user_id FROM user_posts),
{QUESTIONS_CTE}
SELECT question, name, count(DISTINCT user_id) AS users, count(*) AS posts FROM answers GROUP BY 1, 2"""

USAGE_REPORT_SQL = f"""WITH {PARSED_TOPIC_CTE}, {POSTS_CTE},
asked AS (SELECT device, lang FROM posts
          WHERE make_timestamp((created_ms // 30000 + 1) * 30000000) BETWEEN TIMESTAMP '2024-03-09 23:45:00' AND TIMESTAMP '2024-03-10 00:00:00'),
{QUESTIONS_CTE}, c AS (SELECT question, name, count(*) AS n FROM answers GROUP BY 1, 2)
SELECT question, name, CAST(row_number() OVER (PARTITION BY question ORDER BY n DESC, name ASC NULLS LAST) AS INTEGER) AS rank,
       n, n / sum(n) OVER (PARTITION BY question) AS share FROM c"""


PLATFORM_USERS_BY_COUNTRY_SQL = f"""WITH {USER_POSTS_CTE},
u AS (SELECT user_id, count(DISTINCT id) FILTER (WHERE device <> 'Twitter for Android') AS ios,
             count(DISTINCT id) FILTER (WHERE device = 'Twitter for Android') AS android
      FROM user_posts WHERE user_id IS NOT NULL AND device IN ('Twitter for Android', 'Twitter for iPhone', 'Twitter for iPad') GROUP BY 1),
s AS (SELECT 'iOS' AS platform, user_id, ios AS here, android AS there FROM u UNION ALL SELECT 'Android', user_id, android, ios FROM u),
c AS (SELECT platform, n_name AS country, count(*) AS users, count(*) FILTER (WHERE here > there) AS preferring
      FROM s JOIN nation ON n_nationkey = (user_id % 25 + 25) % 25 WHERE here > 0 GROUP BY 1, 2)
SELECT platform, country, CAST(row_number() OVER (PARTITION BY platform ORDER BY users DESC, country) AS INTEGER) AS rank, users, preferring FROM c"""

CLIENT_SWITCHES_SQL = f"""WITH {USER_POSTS_CTE},
f AS (SELECT * FROM user_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1),
s AS (SELECT user_id, device AS to_device, lag(device) OVER (PARTITION BY user_id ORDER BY created_ms, id) AS from_device
      FROM f WHERE user_id IS NOT NULL)
SELECT from_device, to_device, count(*) AS switches, count(DISTINCT user_id) AS users FROM s WHERE from_device <> to_device GROUP BY 1, 2"""

TRENDING_HASHTAGS_SQL = rf"""WITH {USER_POSTS_CTE},
t AS (SELECT *, unnest(regexp_extract_all(text, '(^|[^\p{{L}}\p{{M}}\p{{Nd}}_&])#([\p{{L}}\p{{M}}\p{{Nd}}_]+)', 2)) AS written FROM user_posts),
c AS (SELECT strftime(created_at, '%Y%m%d') AS day, strftime(created_at, '%H') AS hour, lower(written) AS tag,
             count(DISTINCT user_id) AS users, count(DISTINCT id) AS posts
      FROM t WHERE regexp_matches(written, '\p{{L}}') GROUP BY 1, 2, 3)
SELECT day, hour, CAST(row_number() OVER (PARTITION BY day, hour ORDER BY users DESC, posts DESC, tag) AS INTEGER) AS rank, tag, users, posts
FROM c QUALIFY rank <= 10"""
