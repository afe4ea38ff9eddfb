"""Channel and chatter analytics over cleaned messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.operators.rankings import top_k_per_group
from chatlens.session import stored


def channel_summary(messages: DataFrame) -> DataFrame:
    """One activity line per channel: messages, words, distinct chatters, blank
    messages, first and last message time.  ``messages`` are normalised."""
    return (
        messages.where(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum("word_count"), F.lit(0)).alias("words"),
            F.count_distinct("author").alias("chatters"),
            F.count(F.when(F.col("content") == "", 1)).alias("blank_messages"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def cross_channel_chatters(messages: DataFrame, min_channels: int = 2) -> DataFrame:
    """Authors who wrote in at least ``min_channels`` channels, with reach and volume."""
    per_channel = (
        messages.where(F.col("author").isNotNull() & F.col("channel").isNotNull())
        .groupBy("author", "channel")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_channel.groupBy("author")
        .agg(F.count(F.lit(1)).alias("channels"), F.sum("n").alias("messages"))
        .where(F.col("channels") >= F.lit(min_channels))
    )


def spam_repeats(messages: DataFrame, min_repeats: int = 5) -> DataFrame:
    """Groups of identical cleaned text by one author in one channel, posted at
    least ``min_repeats`` times.  ``messages`` are normalised."""
    return (
        messages.where(
            F.col("channel").isNotNull() & F.col("author").isNotNull() & (F.col("content") != "")
        )
        .groupBy("channel", "author", "content")
        .agg(
            F.count(F.lit(1)).alias("repeats"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .where(F.col("repeats") >= F.lit(min_repeats))
    )


def message_length_distribution(messages: DataFrame) -> DataFrame:
    """Messages per channel and length in words.  ``messages`` are normalised."""
    return (
        messages.where(F.col("channel").isNotNull() & F.col("word_count").isNotNull())
        .groupBy("channel", "word_count")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def word_rate_rollup(messages: DataFrame, period: str = "1 hour") -> DataFrame:
    """Per channel and period: words, messages and active minutes.

    Minutes are aggregated first and periods are built from them, so counting
    active minutes needs no distinct aggregate.
    """
    minutes = (
        messages.where(F.col("channel").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("channel", F.window("timestamp", "1 minute").alias("m"))
        .agg(F.sum("word_count").alias("words"), F.count(F.lit(1)).alias("messages"))
        .select("channel", F.col("m.start").alias("minute"), "words", "messages")
    )
    return (
        minutes.groupBy("channel", F.window("minute", period).alias("p"))
        .agg(
            F.coalesce(F.sum("words"), F.lit(0)).alias("words"),
            F.sum("messages").alias("messages"),
            F.count(F.lit(1)).alias("active_minutes"),
        )
        .select("channel", F.col("p.start").alias("hour_start"), "words", "messages", "active_minutes")
    )


def first_time_chatters(messages: DataFrame, window: str = "5 minutes") -> DataFrame:
    """New chatters per channel and window: authors whose first message in the
    channel falls in it."""
    firsts = (
        messages.where(
            F.col("channel").isNotNull() & F.col("author").isNotNull() & F.col("timestamp").isNotNull()
        )
        .groupBy("channel", "author")
        .agg(F.min("timestamp").alias("first_time"))
    )
    return (
        firsts.groupBy("channel", F.window("first_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("new_chatters"))
        .select("channel", F.col("w.start").alias("window_start"), "new_chatters")
    )


def game_word_rate(per_minute: DataFrame, games_of_channels: DataFrame, games: DataFrame) -> DataFrame:
    """Words per minute summed over the channels of each game category.

    ``per_minute`` is ``channel, timestamp, wordcount``; channels without a
    listed game form the null group.  Aggregation happens per channel-minute
    before the join, so only small rows meet the directory.
    """
    rows = per_minute.where(F.col("channel").isNotNull() & F.col("wordcount").isNotNull())
    rows = rows.join(games_of_channels, "channel", "left")
    per_game = rows.groupBy("game_id", "timestamp").agg(F.sum("wordcount").alias("wordcount"))
    names = games.select("game_id", F.col("name").alias("game_name"))
    return per_game.join(names, "game_id", "left").select("game_id", "game_name", "timestamp", "wordcount")


def channel_chatter_overlap(messages: DataFrame, min_shared: int = 20) -> DataFrame:
    """Channel pairs ``a < b`` sharing at least ``min_shared`` chatters, with the
    number shared and their Jaccard similarity.

    Pairing the channels of each author would emit every channel pair of a bot that chats everywhere.
    Instead each channel sets apart its ``min_shared - 1`` most widespread authors.  By that one order,
    the least widespread author that two channels share is set apart in neither if they share enough,
    so pairs come from the other authors only.  Those set apart are then looked up for each pair found.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    edges = stored(messages.select("channel", "author").dropna().distinct())
    # Numbers stand for names from here on: pairs by the million are compared and counted much faster.
    number = F.monotonically_increasing_id()
    sizes = edges.groupBy("channel").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= F.lit(min_shared))
    sizes = stored(sizes.withColumn("c", number))
    reach = stored(edges.groupBy("author").agg(F.count(F.lit(1)).alias("reach")).where("reach > 1").withColumn("u", number))
    links = stored(edges.join(sizes, "channel").join(reach, "author").select("c", "u", "reach"))
    apart = top_k_per_group(links, ["c"], [F.desc("reach"), F.asc("u")], min_shared - 1).select("c", "u")
    rest = links.select("c", "u").join(apart, ["c", "u"], "left_anti")
    a, b = rest.select("u", F.col("c").alias("a")), rest.select("u", F.col("c").alias("b"))
    pairs = stored(a.join(b, "u").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("found")))
    names = apart.groupBy("c").agg(F.collect_list("u").alias("us"))
    of = lambda side: names.select(F.col("c").alias(side), F.col("us").alias(f"us_{side}"))
    none = F.array().cast("array<bigint>")
    looked_up = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        "a", "b", F.coalesce("us_a", none).alias("us_a"), F.coalesce("us_b", none).alias("us_b"))
    looked_up = looked_up.select("a", "b", F.explode(F.concat(
        F.transform("us_a", lambda u: F.struct(F.col("b").alias("c"), u.alias("u"))),
        F.transform(F.array_except("us_b", "us_a"), lambda u: F.struct(F.col("a").alias("c"), u.alias("u"))),
    )).alias("at")).select("a", "b", "at.*")
    more = looked_up.join(links.select("c", "u"), ["c", "u"], "left_semi").groupBy("a", "b").agg(F.count(F.lit(1)).alias("more"))
    side = lambda name: sizes.select(F.col("c").alias(name), F.struct("channel", "size").alias(f"of_{name}"))
    shared = F.col("shared")
    return (
        pairs.join(more, ["a", "b"], "left")
        .withColumn("shared", F.col("found") + F.coalesce("more", F.lit(0)))
        .where(shared >= F.lit(min_shared))
        .join(side("a"), "a").join(side("b"), "b")
        .select(F.least("of_a.channel", "of_b.channel").alias("channel_a"), F.greatest("of_a.channel", "of_b.channel").alias("channel_b"),
                "shared", (shared / (F.col("of_a.size") + F.col("of_b.size") - shared)).alias("jaccard"))
    )


def word_rate_spikes(
    per_minute: DataFrame, lookback_minutes: int = 10, factor: float = 3.0, min_words: int = 20
) -> DataFrame:
    """Channel-minutes whose word count jumps to at least ``factor`` times the
    channel's average over the previous ``lookback_minutes`` minutes (silent
    minutes count as zero), with at least ``min_words`` words.  A channel's first
    ``lookback_minutes`` minutes have no full history and give no spike.

    ``per_minute`` is ``channel, timestamp, wordcount`` (one row per active
    minute).  The trailing sum is a range window over each channel's minutes,
    so a busy channel contributes one row per minute, not one per message.
    """
    rows = per_minute.where(F.col("channel").isNotNull() & F.col("wordcount").isNotNull())
    seconds = F.unix_seconds("timestamp")
    trailing = (
        Window.partitionBy("channel")
        .orderBy(seconds)
        .rangeBetween(-60 * lookback_minutes, -60)
    )
    history = seconds - F.min(seconds).over(Window.partitionBy("channel"))
    average = F.coalesce(F.sum("wordcount").over(trailing), F.lit(0)) / F.lit(float(lookback_minutes))
    return (
        rows.withColumns({"trailing_avg": average, "history": history})
        .where(
            (F.col("history") >= 60 * lookback_minutes)
            & (F.col("wordcount") >= F.lit(min_words))
            & (F.col("wordcount") >= F.lit(factor) * F.col("trailing_avg"))
        )
        .select("channel", "timestamp", "wordcount", "trailing_avg")
    )


def engagement_per_viewer(per_minute: DataFrame, samples: DataFrame) -> DataFrame:
    """Words typed per viewer, for each channel and minute with both values.

    ``samples`` are viewer counts over time (``user_login, sampled_at, viewer_count``).  A minute's
    audience is the latest sample taken before the minute ends, the largest if several share that
    time.  Without a sample both results are null; with no viewers the ratio is.  Samples and
    minutes of a channel are merged in time order in one window, with no join of their ranges.
    """
    minutes = per_minute.where(F.col("channel").isNotNull() & F.col("wordcount").isNotNull())
    minutes = minutes.select("channel", "timestamp", "wordcount", F.expr("timestamp + interval 1 minute").alias("at"))
    counts = samples.groupBy(F.col("user_login").alias("channel"), F.col("sampled_at").alias("at")).agg(
        F.max("viewer_count").alias("sampled"))
    both = minutes.unionByName(counts, allowMissingColumns=True)
    # A minute sorts ahead of a sample taken just as it ends.
    so_far = Window.partitionBy("channel").orderBy("at", F.col("sampled").asc_nulls_first())
    viewers = F.last("sampled", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumn("viewers", viewers).where(F.col("wordcount").isNotNull())
    ratio = F.when(F.col("viewers") > 0, F.col("wordcount") / F.col("viewers"))
    return found.select("channel", "timestamp", "wordcount", "viewers", ratio.alias("words_per_viewer"))


def trending_words(words: DataFrame, k: int = 20) -> DataFrame:
    """Each hour's ``k`` words whose share of all words grew most since the hour before.

    ``words`` are content words.  Returns ``hour_start, word, count, share, gain``, ties by word.  An
    hour that follows one without any word is left out.  Gains are ranked as whole numbers, over the
    common denominator of both hours, so equal gains are told from close ones."""
    hour, later = F.window("timestamp", "1 hour").start.alias("hour_start"), F.col("hour_start") + F.expr("interval 1 hour")
    counts = words.where("timestamp is not null").groupBy(hour, "word").agg(F.count(F.lit(1)).alias("count"))
    both = counts.select("word", F.explode(F.array(
        F.struct("hour_start", "count", F.lit(0).cast("long").alias("before")),
        F.struct(later.alias("hour_start"), F.lit(0).cast("long").alias("count"), F.col("count").alias("before")))).alias("n"))
    both = both.groupBy("n.hour_start", "word").agg(F.sum("n.count").alias("count"), F.sum("n.before").alias("before"))
    totals = counts.groupBy("hour_start").agg(F.sum("count").alias("total"))
    hours = totals.join(totals.select(later.alias("hour_start"), F.col("total").alias("total_before")), "hour_start")
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    gain = whole("count") * whole("total_before") - whole("before") * whole("total")
    rows = both.join(hours, "hour_start").withColumn("order", gain).where((F.col("count") > 0) & (F.col("order") > 0))
    share = F.col("count") / F.col("total")
    return top_k_per_group(rows, ["hour_start"], [F.desc("order"), F.asc("word")], k).select(
        "hour_start", "word", "count", share.alias("share"), (share - F.col("before") / F.col("total_before")).alias("gain"))
