"""Approximate aggregates with bounded memory per group, all mergeable sketches
that Spark combines partially in each task before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_chatters(
    messages: DataFrame, window: str = "5 minutes", lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct authors per channel and window with an HLL sketch.

    ``lg_config_k=14`` gives about 0.8% relative standard error; small groups
    stay in the sketch's exact coupon mode, so a window with a handful of
    chatters is counted exactly.  Names get a first character, as sketches skip empty text.
    """
    return (
        messages.where(
            F.col("channel").isNotNull() & F.col("author").isNotNull() & F.col("timestamp").isNotNull()
        )
        .groupBy("channel", F.window("timestamp", window).alias("w"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("@"), "author"), lg_config_k)).alias("chatters"))
        .select("channel", F.col("w.start").alias("window_start"), "chatters")
    )


def approx_top_words(words: DataFrame, k: int = 10, max_items_tracked: int = 10000) -> DataFrame:
    """Approximately the ``k`` most frequent words per channel.

    A frequent-items sketch tracks at most ``max_items_tracked`` words per
    channel whatever the vocabulary, with count error below 3.5/max_items of
    the channel's occurrences.  ``words`` are content words.
    """
    top = F.expr(f"approx_top_k(word, {int(k)}, {int(max_items_tracked)})")
    return (
        words.where(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(top.alias("top"))
        .select("channel", F.explode("top").alias("t"))
        .select("channel", F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("count"))
    )


def approx_quantiles(
    values: DataFrame,
    group: str,
    column: str,
    probabilities: dict[str, float],
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of ``column`` per group (Greenwald-Khanna); each
    result is a value of the group, with rank error at most 1/accuracy."""
    q = F.percentile_approx(column, list(probabilities.values()), accuracy).alias("_q")
    out = values.where(F.col(group).isNotNull() & F.col(column).isNotNull()).groupBy(group).agg(q)
    return out.select(group, *[F.col("_q")[i].alias(name) for i, name in enumerate(probabilities)])
