"""The live-channel directory: choosing channels and keeping their messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listed_broadcasters(streams: DataFrame) -> DataFrame:
    """One row per ``user_login``: a broadcaster listed more than once counts once, by the
    listing with the largest viewer count, ties to the smaller ``user_name``."""
    order = F.struct((-F.col("viewer_count")).alias("fewest"), "user_name")
    best = F.min_by(F.struct("user_name", "viewer_count", "game_id", "language"), order).alias("_best")
    return streams.groupBy("user_login").agg(best).select("user_login", "_best.*")


def select_channels(
    streams: DataFrame,
    game_id: int | None = None,
    language: str | None = None,
    first: int = 20,
) -> DataFrame:
    """The top ``first`` live channels by viewers, optionally for one game and language.

    Ties go to the smaller ``user_name``, then ``user_login``, in code-point order.  A null game never
    matches a given ``game_id``.  The result has at most ``first`` rows, which
    is what makes it safe to broadcast.
    """
    listed = listed_broadcasters(streams)
    if game_id is not None:
        listed = listed.where(F.col("game_id") == F.lit(game_id))
    if language is not None:
        listed = listed.where(F.col("language") == F.lit(language))
    return (
        listed.orderBy(F.desc("viewer_count"), F.asc("user_name"), F.asc("user_login"))
        .limit(first)
        .select("user_login", "user_name", "viewer_count")
    )


def restrict_to_channels(messages: DataFrame, channels: DataFrame) -> DataFrame:
    """Messages whose channel equals a chosen ``user_login`` exactly.

    ``channels`` comes from ``select_channels`` and is bounded by its ``first``,
    so it is broadcast and the (possibly streaming) message side never shuffles.
    """
    chosen = F.broadcast(channels.select(F.col("user_login").alias("_login")).distinct())
    return messages.join(chosen, messages["channel"] == chosen["_login"], "left_semi")


def channel_games(streams: DataFrame) -> DataFrame:
    """Each listed channel's game category (``channel, game_id``), one row per channel."""
    return (
        streams.where(F.col("user_login").isNotNull())
        .groupBy(F.col("user_login").alias("channel"))
        .agg(F.max("game_id").alias("game_id"))
    )


def with_game(per_channel: DataFrame, games_of_channels: DataFrame) -> DataFrame:
    """Attach ``game_id`` to channel-keyed rows; unlisted channels get null.

    The channel map is an aggregate of the directory; the join is left to the
    planner, which broadcasts it at run time when its measured size allows and
    shuffles otherwise.
    """
    return per_channel.join(games_of_channels, "channel", "left")
