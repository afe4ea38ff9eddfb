"""Who comes back, who moves on, and which channels share an audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.operators.activity import channel_chatter_overlap
from chatlens.operators.rankings import top_k_per_group
from chatlens.session import kept

WINDOW = "5 minutes"


def _placed(messages: DataFrame) -> DataFrame:
    """Time, channel and author of the messages that have all three."""
    return messages.select("timestamp", "channel", "author").dropna()


def chatter_retention(messages: DataFrame, day_starts: str = "12 hours") -> DataFrame:
    """How many of a channel's new chatters write there again on later days.

    A day starts ``day_starts`` after midnight UTC and bears the date it starts on, so an evening
    that passes midnight is one day.  Authors whose first day in a channel is the same are a cohort.
    Returns ``channel, cohort_day, days_later, chatters, retention``.  An author's days are gathered
    before anything else is counted, so a busy author weighs no more than a quiet one."""
    day = F.to_date(F.col("timestamp") - F.expr(f"interval {day_starts}"))
    days = _placed(messages).groupBy("channel", "author").agg(F.collect_set(day).alias("days"))
    seen = days.select("channel", F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    counts = seen.groupBy("channel", "cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("chatters"))
    size = F.max(F.when(F.col("days_later") == 0, F.col("chatters"))).over(Window.partitionBy("channel", "cohort_day"))
    return counts.withColumn("retention", F.col("chatters") / size)


def chat_sessions(messages: DataFrame, gap: str = "10 minutes", delay: str | None = None) -> DataFrame:
    """Sessions of each author in each channel: runs of messages at most ``gap`` apart.

    Returns ``channel, user, session_start, session_end, msgcount``.  On a stream, ``delay`` is how
    late messages may come; a session is emitted once, after it has closed.  A table is first
    counted by second of arrival, so that an author who writes all the time is no hot group."""
    placed = _placed(messages)
    if messages.isStreaming:
        rows = placed.withWatermark("timestamp", delay or gap).withColumn("n", F.lit(1))
    else:
        rows = placed.groupBy("timestamp", "channel", "author").agg(F.count(F.lit(1)).alias("n"))
    # A session window ends just before its length is over; a pause of exactly the gap still counts.
    session = F.session_window("timestamp", f"{gap} 1 microsecond")
    return rows.groupBy("channel", F.col("author").alias("user"), session).agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"), F.sum("n").alias("msgcount")
    ).drop("session_window")


def audience_flow(messages: DataFrame, min_moved: int = 3) -> DataFrame:
    """Groups of authors who leave one channel for another from one 5-minute window to the next.

    An author moves if all their messages of the window are in one channel and all those of the window
    before in another.  Returns ``from_channel, to_channel, window_start, moved, share`` of moves that
    at least ``min_moved`` authors made; ``share`` is that of all who wrote in the channel they left."""
    placed = _placed(messages).select("channel", "author", F.window("timestamp", WINDOW).start.alias("start"))
    next_start = F.col("start") + F.expr(f"interval {WINDOW}")
    homes = placed.groupBy("author", "start").agg(F.min("channel").alias("home"), F.max("channel").alias("other"))
    homes = homes.select("author", "start", F.when(F.col("home") == F.col("other"), F.col("home")).alias("home"))
    # Each window's home is where an author comes from in the window after it.
    steps = homes.select("author", F.explode(F.array(
        F.struct("start", F.lit(None).cast("string").alias("came"), F.col("home").alias("went")),
        F.struct(next_start.alias("start"), F.col("home").alias("came"), F.lit(None).cast("string").alias("went")))).alias("step"))
    moves = steps.groupBy("author", F.col("step.start").alias("window_start")).agg(
        F.max("step.came").alias("from_channel"), F.max("step.went").alias("to_channel"))
    moves = moves.where("from_channel != to_channel").groupBy("from_channel", "to_channel", "window_start").agg(
        F.count(F.lit(1)).alias("moved")).where(F.col("moved") >= F.lit(min_moved))
    audience = placed.groupBy(F.col("channel").alias("from_channel"), next_start.alias("window_start")).agg(
        F.count_distinct("author").alias("audience"))
    return moves.join(audience, ["from_channel", "window_start"]).select(
        "from_channel", "to_channel", "window_start", "moved", (F.col("moved") / F.col("audience")).alias("share"))


def group_by_links(links: DataFrame) -> DataFrame:
    """Join nodes that single links (``node``, ``link``) connect; returns ``node`` and its ``root``.

    Every node has one link, to its most similar node by one common order, so following links can
    only end in two nodes that link to each other; the lesser one is the root.  Each round doubles the
    way that a node looks ahead, so the rounds grow with the logarithm of the longest chain."""
    ahead = links.select(F.col("node").alias("link"), F.col("link").alias("next"))
    mutual = F.col("next") == F.col("node")
    reached = kept(links.join(ahead, "link").select(
        "node", F.when(mutual, F.least("node", "link")).otherwise(F.col("link")).alias("root")))
    while True:
        ahead = reached.select(F.col("node").alias("root"), F.col("root").alias("next"))
        further = kept(reached.join(ahead, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
        reached = further.drop("moved")
        if further.where("moved").isEmpty():
            return reached


def channel_communities(messages: DataFrame, min_shared: int = 20) -> DataFrame:
    """Groups of channels that share their chatters: ``channel, community, channels``.

    Each channel is linked to the one with the most similar set of authors (Jaccard; ties to the first
    name) among those that share at least ``min_shared``.  Linked channels form a community, named after
    its first channel; a channel without a link is one of its own."""
    names = kept(messages.select("channel", "author").where("channel is not null").distinct())
    pairs = channel_chatter_overlap(names, min_shared)
    both = F.explode(F.array(F.struct(F.col("channel_a").alias("node"), F.col("channel_b").alias("link")),
                             F.struct(F.col("channel_b").alias("node"), F.col("channel_a").alias("link"))))
    best = top_k_per_group(pairs.select("jaccard", both.alias("pair")).select("pair.*", "jaccard"), ["node"], [F.desc("jaccard"), F.asc("link")], 1)
    roots = group_by_links(kept(best.select("node", "link")))
    grouped = names.select("channel").distinct().join(roots, F.col("channel") == F.col("node"), "left").select(
        "channel", F.coalesce("root", "channel").alias("root"))
    groups = grouped.groupBy("root").agg(F.min("channel").alias("community"), F.count(F.lit(1)).alias("channels"))
    return grouped.join(groups, "root").select("channel", "community", "channels")
