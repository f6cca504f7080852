"""Listening reports over the log: what users play, when, where and how.

Most reports count each event once: replayed deliveries (records equal on
every column but load position and file) are removed first by one hash
aggregation.  Counts of distinct listeners, sessions and songs are exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.text import browser_family, platform_family, region_code
from playmart.functions.time import (
    epoch_ms_to_timestamp,
    hour_of_day,
    iso_week,
    iso_week_year,
    utc_date,
    week_start,
    weekday_iso,
)
from playmart.operators.filters import distinct_events, event_hashes, filter_plays, nonempty_user
from playmart.operators.ranking import top_k_per_group, top_k_with_ties
from playmart.operators.runs import run_starts
from playmart.operators.sequence import carry_forward_start, with_next, with_previous
from playmart.plans import inputs
from playmart.session import ensure_checkpoint_dir


def _listeners(col: str = "userId"):
    """Distinct non-empty user ids."""
    return F.count_distinct(F.when(nonempty_user(col), F.col(col)))


def _plays(log: DataFrame, *columns: str) -> DataFrame:
    """These columns of every play, replays removed."""
    return distinct_events(filter_plays(log), columns)


# ---- transforms -------------------------------------------------------------

def top_songs_from(log: DataFrame, k: int = 100) -> DataFrame:
    plays = _plays(log, "userId", "song", "artist").where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    per_song = plays.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners"))
    return top_k_with_ties(per_song, k, "plays").select("rank", "song", "artist", "plays", "listeners")


def top_artists_from(log: DataFrame, k: int = 50) -> DataFrame:
    plays = _plays(log, "userId", "song", "artist").where(F.col("artist").isNotNull())
    per_artist = plays.groupBy("artist").agg(
        F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners"), F.count_distinct("song").alias("songs")
    )
    return top_k_with_ties(per_artist, k, "plays").select("rank", "artist", "plays", "listeners", "songs")


def plays_by_hour_from(log: DataFrame) -> DataFrame:
    plays = _plays(log, "ts", "userId", "level").where(F.col("ts").isNotNull())
    return plays.groupBy(hour_of_day("ts").alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("plays"), _listeners().alias("users")
    )


def daily_activity_from(log: DataFrame) -> DataFrame:
    rows = distinct_events(log, ["ts", "page", "userId", "sessionId", "level"]).where(F.col("ts").isNotNull())
    play = F.col("page") == F.lit("NextSong")
    return rows.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(play).alias("plays"),
        _listeners().alias("active_users"),
        F.count_distinct("sessionId").alias("sessions"),
        F.count_if(play & (F.col("level") == F.lit("paid"))).alias("paid_plays"),
    )


def user_level_history_from(log: DataFrame) -> DataFrame:
    rows = log.where(nonempty_user() & F.col("ts").isNotNull() & F.col("level").isNotNull()).select(
        inputs.user_number().alias("user_id"), "ts", "ingest_seq", "level"
    )
    runs = run_starts(rows, "user_id", "ts", "ingest_seq", "level")
    return runs.select(
        "user_id",
        "level",
        epoch_ms_to_timestamp("start_ms").alias("valid_from"),
        epoch_ms_to_timestamp("next_start_ms").alias("valid_to"),
        "is_current",
    )


def level_transitions_from(log: DataFrame) -> DataFrame:
    rows = log.where(nonempty_user() & F.col("ts").isNotNull() & F.col("level").isNotNull()).select(
        inputs.user_number().alias("user_id"), "ts", "ingest_seq", "level"
    )
    runs = run_starts(rows, "user_id", "ts", "ingest_seq", "level")
    changes = runs.where(F.col("prev_level").isNotNull())
    return changes.groupBy(
        week_start(utc_date("start_ms")).alias("week_start"),
        F.concat(F.col("prev_level"), F.lit("->"), F.col("level")).alias("change"),
    ).agg(F.count(F.lit(1)).alias("users"))


def session_summary_from(log: DataFrame) -> DataFrame:
    rows = distinct_events(log, ["sessionId", "userId", "ts", "page", "song", "artist"])
    play = F.col("page") == F.lit("NextSong")
    return rows.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min(F.when(nonempty_user(), inputs.user_number())).alias("user_id"),
        epoch_ms_to_timestamp(F.min("ts")).alias("started"),
        epoch_ms_to_timestamp(F.max("ts")).alias("ended"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(play).alias("plays"),
        F.count_distinct(
            F.when(play & F.col("song").isNotNull() & F.col("artist").isNotNull(), F.struct("song", "artist"))
        ).alias("songs"),
    )


def user_summary_from(log: DataFrame) -> DataFrame:
    # One row per event; a tie on ts is broken by the event's latest delivery.
    columns = ["userId", "sessionId", "page", "song", "artist", "length", "ts", "level"]
    rows = log.where(nonempty_user()).groupBy(*columns, *event_hashes()).agg(F.max("ingest_seq").alias("ingest_seq"))
    play = F.col("page") == F.lit("NextSong")
    return rows.groupBy("userId").agg(
        F.count_if(play).alias("plays"),
        F.count_distinct("sessionId").alias("sessions"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("seconds_played"),
        F.count_distinct(
            F.when(play & F.col("song").isNotNull() & F.col("artist").isNotNull(), F.struct("song", "artist"))
        ).alias("songs"),
        epoch_ms_to_timestamp(F.min("ts")).alias("first_seen"),
        epoch_ms_to_timestamp(F.max("ts")).alias("last_seen"),
        F.max_by("level", F.struct("ts", "ingest_seq")).alias("level"),
    ).select(
        inputs.user_number().alias("user_id"),
        "plays", "sessions", "seconds_played", "songs", "first_seen", "last_seen", "level",
    )


def top_songs_per_location_from(log: DataFrame, k: int = 3) -> DataFrame:
    plays = _plays(log, "location", "song", "artist").where(
        F.col("location").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull()
    )
    counted = plays.groupBy("location", "song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    return top_k_per_group(counted, k, ["location"], "plays").select("location", "rank", "song", "artist", "plays")


def unmatched_songs_from(log: DataFrame, records: DataFrame) -> DataFrame:
    plays = filter_plays(log).select("song", "artist", "length")
    keys = records.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")
    ).where(F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("length").isNotNull()).distinct()
    unmatched = plays.join(keys, ["song", "artist", "length"], "left_anti")
    counted = unmatched.groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
    titles = records.select(F.col("title").alias("_t")).where(F.col("_t").isNotNull()).distinct()
    return counted.join(titles, counted["song"] == titles["_t"], "left").select(
        "song", "artist", "length", "plays", F.col("_t").isNotNull().alias("title_known")
    )


def page_funnel_from(log: DataFrame) -> DataFrame:
    rows = distinct_events(log, ["ts", "page", "userId"]).where(F.col("ts").isNotNull())
    return rows.groupBy(utc_date("ts").alias("day"), "page").agg(
        F.count(F.lit(1)).alias("events"),
        _listeners().alias("users"),
        F.count_if(F.col("userId") == F.lit("")).alias("guests"),
    )


def plays_by_weekday_from(log: DataFrame) -> DataFrame:
    plays = _plays(log, "ts", "userId").where(F.col("ts").isNotNull()).withColumn("_d", utc_date("ts"))
    return plays.groupBy(
        iso_week_year(F.col("_d")).alias("iso_year"),
        iso_week(F.col("_d")).alias("week"),
        weekday_iso(F.col("_d")).alias("weekday"),
    ).agg(F.count(F.lit(1)).alias("plays"), _listeners().alias("users"))


def rolling_active_listeners_from(log: DataFrame, days: int = 7) -> DataFrame:
    """Daily and trailing-window distinct listeners.

    Each (user, day) of activity is spread to the ``days`` windows it falls
    in -- a fixed fan-out -- so the window counts are plain aggregations.
    """
    active = log.where(nonempty_user() & F.col("ts").isNotNull()).select(
        "userId", utc_date("ts").alias("day"), (F.col("level") == F.lit("paid")).alias("paid")
    )
    per_day = active.groupBy("userId", "day").agg(F.max(F.coalesce("paid", F.lit(False))).alias("paid"))
    bounds = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spread = per_day.select(
        "userId", "paid", F.posexplode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("_off", "d")
    )
    per_user_window = spread.groupBy("d", "userId").agg(
        F.max("paid").alias("paid"), F.max(F.col("_off") == 0).alias("today")
    )
    counts = per_user_window.groupBy("d").agg(
        F.count_if("today").alias("dau"), F.count(F.lit(1)).alias("wau"), F.count_if("paid").alias("paid_wau")
    )
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    return calendar.join(counts, "d", "left").select(
        F.col("d").alias("day"),
        F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
        F.coalesce("wau", F.lit(0)).cast("long").alias("wau"),
        F.coalesce("paid_wau", F.lit(0)).cast("long").alias("paid_wau"),
    )


def registration_cohorts_from(log: DataFrame) -> DataFrame:
    registered = log.where(nonempty_user() & F.col("registration").isNotNull())
    cohorts = registered.groupBy("userId").agg(
        F.date_format(utc_date(F.min("registration").cast("long")), "yyyy-MM").alias("cohort")
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    weekly = (
        log.where(nonempty_user() & F.col("ts").isNotNull())
        .select("userId", week_start(utc_date("ts")).alias("week_start"))
        .distinct()
    )
    active = weekly.join(cohorts, "userId").groupBy("cohort", "week_start").agg(
        F.count(F.lit(1)).alias("active_users")
    )
    return active.join(sizes, "cohort").select("cohort", "week_start", "active_users", "cohort_size")


def agent_share_from(log: DataFrame) -> DataFrame:
    plays = _plays(log, "userAgent", "userId")
    return plays.groupBy(
        browser_family(F.col("userAgent")).alias("browser"), platform_family(F.col("userAgent")).alias("platform")
    ).agg(F.count(F.lit(1)).alias("plays"), _listeners().alias("users"))


def plays_by_state_from(log: DataFrame) -> DataFrame:
    plays = _plays(log, "location", "userId", "level")
    return plays.groupBy(region_code(F.col("location")).alias("region")).agg(
        F.count(F.lit(1)).alias("plays"),
        _listeners().alias("users"),
        (F.count_if(F.col("level") == F.lit("paid")) / F.count(F.lit(1))).alias("paid_share"),
    )


def co_played_songs_from(log: DataFrame, k: int = 100) -> DataFrame:
    """Top-k song pairs by the number of sessions holding both, ties kept.

    A pair is in at most as many sessions as its rarer song, so all pairs in
    ``t`` or more sessions are found among the songs in at least ``t``.  If
    there are ``k`` such pairs the answer is exact; otherwise ``t`` is lowered
    (down to 1, which counts every pair).  Rare songs -- most of a long-tailed
    catalogue -- never form pairs, and rare pairs are dropped before ranking.
    """
    ensure_checkpoint_dir(log.sparkSession)
    sets = filter_plays(log).where(F.col("song").isNotNull()).select("sessionId", "song").distinct().checkpoint(eager=True)
    spread = sets.groupBy("song").agg(F.count(F.lit(1)).alias("n"))
    probe = max(2, math.isqrt(2 * k) + 2)
    top_n = [r["n"] for r in spread.orderBy(F.col("n").desc()).limit(probe).collect()]
    if len(top_n) < 2:
        return log.sparkSession.createDataFrame([], "song_a string, song_b string, sessions bigint, rank int")
    t = max(1, top_n[-1] // 2)
    while True:
        frequent = spread.where(F.col("n") >= t).select("song")
        members = sets.join(frequent, "song", "left_semi")
        a = members.select("sessionId", F.col("song").alias("song_a"))
        b = members.select("sessionId", F.col("song").alias("song_b"))
        pairs = (
            a.join(b, "sessionId")
            .where(F.col("song_a") < F.col("song_b"))
            .groupBy("song_a", "song_b")
            .agg(F.count(F.lit(1)).alias("sessions"))
            .where(F.col("sessions") >= t)
        )
        top = top_k_with_ties(pairs, k, "sessions")
        if t == 1 or top.count() >= k:
            return top.select("song_a", "song_b", "sessions", "rank")
        t = max(1, t // 2)


def skipped_plays_from(log: DataFrame, fraction: float = 0.5, min_plays: int = 1) -> DataFrame:
    """Skip rate per song: a play is skipped when the next play of the same
    session starts before ``fraction`` of the song's length has passed.

    Replays are removed first (a replay would look like an instant skip).
    Plays of a session are ordered by time, then item, song, artist and length.
    Plays without a following play in their session are not judged.
    Returns song, artist, plays, judged, skips and skip_rate (skips / judged,
    NULL when nothing was judged) for songs with at least ``min_plays``.
    """
    plays = _plays(log, "sessionId", "itemInSession", "ts", "song", "artist", "length").where(
        F.col("ts").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull()
    ).select(
        "sessionId", "ts", "song", "artist", "length",
        F.struct("itemInSession", "song", "artist", "length").alias("_order"),
    )
    ordered = with_next(plays, "sessionId", "ts", "_order")
    gap = F.col("next_ts") - F.col("ts")
    judged = F.col("next_ts").isNotNull() & F.col("length").isNotNull()
    skipped = judged & (gap < F.col("length") * F.lit(1000.0 * fraction))
    per_song = ordered.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(judged).alias("judged"),
        F.count_if(skipped).alias("skips"),
    )
    return per_song.where(F.col("plays") >= min_plays).withColumn(
        "skip_rate", F.when(F.col("judged") > 0, F.col("skips") / F.col("judged"))
    )


def session_gaps_from(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Listening sessions rebuilt from event time: a listener's new session
    starts when more than ``gap_minutes`` pass without an event.

    Replays are removed first.  Returns per rebuilt session: user_id,
    session_start, session_end, events, plays and service_sessions (distinct
    sessionId values inside it), for comparison with the service's own
    session numbering.
    """
    rows = distinct_events(log, ["userId", "ts", "page", "sessionId"], keep_first_delivery=True).where(nonempty_user() & F.col("ts").isNotNull()).select(
        inputs.user_number().alias("user_id"), "ts", "ingest_seq", "page", "sessionId"
    )
    with_gap = with_previous(rows, "user_id", "ts", "ingest_seq", ["ts"])
    flagged = with_gap.withColumn(
        "_start", F.col("prev_ts").isNull() | ((F.col("ts") - F.col("prev_ts")) > F.lit(gap_minutes * 60_000))
    )
    assigned = carry_forward_start(flagged, "user_id", "ts", "ingest_seq", "_start")
    return assigned.groupBy("user_id", "segment_start").agg(
        epoch_ms_to_timestamp(F.max("ts")).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == F.lit("NextSong")).alias("plays"),
        F.count_distinct("sessionId").alias("service_sessions"),
    ).select(
        "user_id", epoch_ms_to_timestamp("segment_start").alias("session_start"),
        "session_end", "events", "plays", "service_sessions",
    )


def artist_retention_from(log: DataFrame) -> DataFrame:
    """Per artist: listeners, and how many of them came back to the artist in
    a later Monday-starting UTC week than their first.

    One row per (artist, listener, week) is kept first, so a heavy listener
    or a hot artist is combined map-side before any shuffle.
    """
    plays = filter_plays(log).where(nonempty_user() & F.col("artist").isNotNull() & F.col("ts").isNotNull())
    weeks = plays.select("artist", "userId", week_start(utc_date("ts")).alias("week")).distinct()
    per_listener = weeks.groupBy("artist", "userId").agg(F.count(F.lit(1)).alias("_weeks"))
    return per_listener.groupBy("artist").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.count_if(F.col("_weeks") >= 2).alias("returning"),
    ).withColumn("retention", F.col("returning") / F.col("listeners"))


def artist_payouts_from(log: DataFrame, fee: float = 1.0) -> DataFrame:
    """Per UTC month and artist: what the artist earns if each paying listener's
    ``fee`` is divided in proportion to the listener's own plays of the month."""
    paid = _plays(log, "ts", "userId", "level", "artist").where(
        (F.col("level") == F.lit("paid")) & nonempty_user() & F.col("artist").isNotNull() & F.col("ts").isNotNull()
    )
    per_artist = paid.groupBy(F.date_format(utc_date("ts"), "yyyy-MM").alias("month"), "userId", "artist").agg(
        F.count(F.lit(1)).alias("plays")
    )
    per_listener = per_artist.groupBy("month", "userId").agg(F.sum("plays").alias("_all"))
    return per_artist.join(per_listener, ["month", "userId"]).groupBy("month", "artist").agg(
        F.sum("plays").alias("plays"),
        F.count(F.lit(1)).alias("listeners"),
        F.sum(F.lit(float(fee)) * F.col("plays") / F.col("_all")).alias("payout"),
    )


# ---- jobs -------------------------------------------------------------------

def _log(spark, root):
    return inputs.listen_log(spark, root)


def top_songs(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most played (song, artist) pairs with distinct listeners, ties at the cut kept."""
    return top_songs_from(_log(spark, root), k)


def top_artists(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The k most played artists with distinct listeners and songs, ties at the cut kept."""
    return top_artists_from(_log(spark, root), k)


def plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per UTC hour of day and subscription level."""
    return plays_by_hour_from(_log(spark, root))


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: events, plays, active listeners, sessions and paid plays."""
    return daily_activity_from(_log(spark, root))


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods during which each listener's level stayed the same (slowly changing history)."""
    return user_level_history_from(_log(spark, root))


def level_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Upgrades and downgrades per Monday-starting week, from the level history."""
    return level_transitions_from(_log(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per service session: listener, first and last event, events, plays and distinct songs."""
    return session_summary_from(_log(spark, root))


def user_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: plays, sessions, listening time, distinct songs, first and last activity, latest level."""
    return user_summary_from(_log(spark, root))


def top_songs_per_location(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k most played songs in each listener location, ties kept."""
    return top_songs_per_location_from(_log(spark, root), k)


def unmatched_songs(spark: SparkSession, root: str) -> DataFrame:
    """Played (song, artist, length) values that no song record matches exactly, with counts."""
    return unmatched_songs_from(_log(spark, root), inputs.song_records(spark, root))


def page_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Events, listeners and guests per UTC day and page."""
    return page_funnel_from(_log(spark, root))


def plays_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per ISO week-year, week and weekday."""
    return plays_by_weekday_from(_log(spark, root))


def rolling_active_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Daily, seven-day and paid seven-day distinct listeners for every day of the span."""
    return rolling_active_listeners_from(_log(spark, root))


def registration_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly active listeners per registration-month cohort, with cohort sizes."""
    return registration_cohorts_from(_log(spark, root))


def agent_share(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per browser family and platform parsed from the user agent."""
    return agent_share_from(_log(spark, root))


def plays_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners and paid share per region code of the listener location."""
    return plays_by_state_from(_log(spark, root))


def co_played_songs(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k song pairs found together in the most sessions, ties kept."""
    return co_played_songs_from(_log(spark, root), k)


def skipped_plays(spark: SparkSession, root: str, fraction: float = 0.5) -> DataFrame:
    """Per song: plays, plays followed by another in the session, and how many were skipped."""
    return skipped_plays_from(_log(spark, root), fraction)


def session_gaps(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions rebuilt per listener from inactivity gaps, compared with the service's session ids."""
    return session_gaps_from(_log(spark, root), gap_minutes)


def artist_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per artist: listeners and how many came back to the artist in a later week."""
    return artist_retention_from(_log(spark, root))


def artist_payouts(spark: SparkSession, root: str, fee: float = 1.0) -> DataFrame:
    """Each artist's monthly share of the fees of the paying listeners who played it."""
    return artist_payouts_from(_log(spark, root), fee)
