"""Named queries: each takes ``(spark, root)``, reads the tables under ``root``
and returns a DataFrame.  They are thin compositions of the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import activity, approx, audience, channels, delivery, metrics, rankings, views, words
from chatlens.operators import messages as msg
from chatlens.plans import batch
from chatlens.session import job_folder, use_utc
from chatlens.sources import quarantine, serving, summaries, wire
from chatlens.sources.tables import read_table, table_path


def chat_messages(spark: SparkSession, root: str) -> DataFrame:
    """The chat log under ``root``, in a UTC session."""
    use_utc(spark)
    return read_table(spark, root, "chat_messages")


def _normalized(spark: SparkSession, root: str) -> DataFrame:
    return msg.normalize_messages(chat_messages(spark, root))


def _content_words(spark: SparkSession, root: str) -> DataFrame:
    return words.content_words(_normalized(spark, root))


def normalized_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each message with cleaned whitespace and its word count."""
    return _normalized(spark, root)


def message_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per word occurrence of the cleaned messages."""
    return words.tokenize(_normalized(spark, root))


def content_words(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences without stop words."""
    return _content_words(spark, root)


def words_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Words typed per channel and UTC minute."""
    return metrics.words_per_window(_normalized(spark, root), "1 minute")


def word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word per channel, stop words removed."""
    return metrics.word_frequencies(_content_words(spark, root))


def word_frequencies_windowed(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word per channel and 5-minute window."""
    return metrics.word_frequencies(_content_words(spark, root), window="5 minutes")


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Messages per channel and user."""
    return metrics.user_activity(chat_messages(spark, root))


def user_activity_windowed(spark: SparkSession, root: str) -> DataFrame:
    """Messages per channel, user and 5-minute window."""
    return metrics.user_activity(chat_messages(spark, root), window="5 minutes")


def peak_word_rate(spark: SparkSession, root: str) -> DataFrame:
    """The busiest minute's word count per channel and 10-minute window."""
    return rankings.peak_word_rate(words_per_minute(spark, root), "10 minutes", ordered=True)


def peak_user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Each user's best 5-minute window per channel."""
    return rankings.peak_user_activity(user_activity_windowed(spark, root))


def peak_word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Each word's best 5-minute window per channel."""
    return rankings.peak_word_frequencies(word_frequencies_windowed(spark, root))


def top_users(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's three most active users by best 5-minute window."""
    return rankings.top_users(peak_user_activity(spark, root), 3, ordered=True)


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's five most frequent words by best 5-minute window."""
    return rankings.top_words(peak_word_frequencies(spark, root), 5, ordered=True)


def top_users_by_total(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's three most active users by total messages."""
    return rankings.top_users(user_activity(spark, root), 3, ordered=True)


def top_words_by_total(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's five most frequent words by total occurrences."""
    return rankings.top_words(word_frequencies(spark, root), 5, ordered=True)


# --- wire records -----------------------------------------------------------

def chat_wire(spark: SparkSession, root: str) -> DataFrame:
    """The recorded chat topic under ``root``, in a UTC session."""
    use_utc(spark)
    return read_table(spark, root, "chat_wire")


def week_messages(spark: SparkSession, root: str) -> DataFrame:
    """The decoded messages of the week's topic under ``root``, in a UTC session."""
    use_utc(spark)
    return msg.decode_messages(read_table(spark, root, "chat_wire_week"))


def decode_wire_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed message rows from raw topic payloads, with partition and offset."""
    return msg.decode_messages(chat_wire(spark, root), keep=["partition", "offset"])


def decode_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Route decoded records: complete ones to the message table, others to the
    quarantine; returns each record's partition, offset and status as written."""
    folder = f"{job_folder(spark, 'decode_quarantine')}/routed"
    checked = msg.decode_with_status(chat_wire(spark, root), keep=["partition", "offset", "received_at"])
    quarantine.route_records(checked, folder)
    passed = quarantine.read_messages(spark, folder).select("partition", "offset", F.lit(msg.STATUS_OK).alias("status"))
    held = quarantine.read_quarantine(spark, folder).select("partition", "offset", "status")
    return passed.unionByName(held)


def wire_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Messages encoded to wire JSON and decoded back."""
    return msg.decode_messages(msg.encode_messages(chat_messages(spark, root)))


def publish_chat_messages(spark: SparkSession, root: str) -> DataFrame:
    """Publish every message as a JSON record to a folder; returns the published records."""
    folder = f"{job_folder(spark, 'publish_chat_messages')}/topic"
    wire.publish_records(msg.encode_messages(chat_messages(spark, root)), folder, fmt="text")
    return wire.read_published(spark, folder, fmt="text")


def wire_resend_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Topic records without re-read copies and producer resends."""
    return msg.first_copies(chat_wire(spark, root))


# --- channel directory ----------------------------------------------------------

LIVE_GAME_ID = 771203
LIVE_LANGUAGE = "en"
LIVE_CHANNELS = 10


def channel_selection(spark: SparkSession, root: str, game_id: int | None = None,
                      language: str | None = None, first: int = 20) -> DataFrame:
    """Top live channels by viewers, optionally of one game and language."""
    use_utc(spark)
    return channels.select_channels(read_table(spark, root, "live_streams"), game_id, language, first)


def selected_channel_messages(spark: SparkSession, root: str, game_id: int | None = None,
                              language: str | None = None, first: int = 20) -> DataFrame:
    """Messages of the selected channels only."""
    chosen = channel_selection(spark, root, game_id, language, first)
    return channels.restrict_to_channels(chat_messages(spark, root), chosen)


# --- serving views ---------------------------------------------------------------

def word_count_series(spark: SparkSession, root: str, until=None, lookback: str = "30 minutes") -> DataFrame:
    """Current words per channel and minute from the serving history."""
    use_utc(spark)
    return views.word_count_series(read_table(spark, root, "serving_wordcount"), until, lookback)


def word_leaderboard(spark: SparkSession, root: str, channel: str | None = None) -> DataFrame:
    """Current count per channel and word from the serving history."""
    use_utc(spark)
    return views.word_leaderboard(read_table(spark, root, "serving_wordfreq"), channel)


def user_leaderboard(spark: SparkSession, root: str, channel: str | None = None) -> DataFrame:
    """Current message count per channel and user from the serving history."""
    use_utc(spark)
    return views.user_leaderboard(read_table(spark, root, "serving_msgperuser"), channel)


def serving_distinct_rows(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """The word-frequency serving table read as a set."""
    use_utc(spark)
    return serving.read_serving(spark, table_path(root, "serving_wordfreq"), "wordfreq", n)


def serving_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Add word totals of the messages to the word-frequency serving table and read both as one set.

    The table's recorded rows stay where they are; only the new ones are written."""
    table = f"{job_folder(spark, 'serving_upsert')}/wordfreq"
    serving.serve_batch(word_frequencies(spark, root), table)
    return serving_distinct_rows(spark, root).union(serving.read_serving(spark, table, "wordfreq")).distinct()


def serving_generation_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Append, overwrite, append, then remove what the overwrite replaced; the table read as a set."""
    table = f"{job_folder(spark, 'serving_generation_cleanup')}/wordfreq"
    serving.serve_batch(serving_distinct_rows(spark, root), table)
    serving.serve_batch(word_frequencies(spark, root), table, mode="overwrite")
    serving.serve_batch(top_words(spark, root), table)
    serving.remove_replaced(spark, table, settled_seconds=0)
    return serving.read_serving(spark, table, "wordfreq")


# --- channel and chatter analytics ---------------------------------------------

def channel_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One activity line per channel."""
    return activity.channel_summary(_normalized(spark, root))


def cross_channel_chatters(spark: SparkSession, root: str) -> DataFrame:
    """Authors active in more than one channel."""
    return activity.cross_channel_chatters(chat_messages(spark, root))


def spam_repeats(spark: SparkSession, root: str, min_repeats: int = 5) -> DataFrame:
    """Authors posting the same cleaned text at least ``min_repeats`` times in a channel."""
    return activity.spam_repeats(_normalized(spark, root), min_repeats)


def message_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Messages per channel and length in words."""
    return activity.message_length_distribution(_normalized(spark, root))


def word_rate_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly words, messages and active minutes per channel."""
    return activity.word_rate_rollup(_normalized(spark, root), "1 hour")


def first_time_chatters(spark: SparkSession, root: str) -> DataFrame:
    """New chatters per channel and 5-minute window."""
    return activity.first_time_chatters(chat_messages(spark, root), "5 minutes")


def busiest_minute_per_channel(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's busiest minute by words typed (earliest on ties)."""
    return rankings.busiest_window(words_per_minute(spark, root))


def _games_of_channels(spark: SparkSession, root: str) -> DataFrame:

    return channels.channel_games(read_table(spark, root, "live_streams"))


def word_rate_by_game(spark: SparkSession, root: str) -> DataFrame:
    """Words per minute summed over the channels of each game."""
    return activity.game_word_rate(
        words_per_minute(spark, root), _games_of_channels(spark, root), read_table(spark, root, "games")
    )


def top_words_per_game(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most used words of each game's chat, stop words removed."""
    per_channel = word_frequencies(spark, root).where(F.col("channel").isNotNull())
    per_game = (
        channels.with_game(per_channel, _games_of_channels(spark, root))
        .groupBy("game_id", "word")
        .agg(F.sum("count").alias("count"))
    )
    return rankings.top_k_per_group(per_game, ["game_id"], [F.desc("count"), F.asc("word")], k).select(
        "game_id", "word", "count"
    )


def global_top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most used words across all channels, stop words removed."""
    totals = _content_words(spark, root).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return totals.orderBy(F.desc("count"), F.asc("word")).limit(k)


# --- approximate aggregates -------------------------------------------------------

def approx_distinct_chatters(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct chatters per channel and 5-minute window."""
    return approx.approx_distinct_chatters(chat_messages(spark, root), "5 minutes")


def approx_top_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Approximately the ``k`` most frequent words per channel."""
    return approx.approx_top_words(_content_words(spark, root), k)


def approx_word_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each channel's per-minute words."""
    return approx.approx_quantiles(
        words_per_minute(spark, root), "channel", "wordcount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


# --- delivery timing ---------------------------------------------------------------

def _decoded_with_receipt(spark: SparkSession, root: str) -> DataFrame:
    return msg.decode_messages(chat_wire(spark, root), keep=["received_at"])


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, records the 1-minute word-rate stream may drop as late."""
    return delivery.late_row_report(_decoded_with_receipt(spark, root), "1 minute", "1 minute")


def delivery_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Receive lag percentiles per channel, to choose watermark delays."""
    return delivery.lag_profile(_decoded_with_receipt(spark, root))


# --- batch serving jobs --------------------------------------------------------------

def _ranked_to_serving(spark: SparkSession, root: str, name: str):

    serving_root = f"{job_folder(spark, name)}/serving"
    return batch.run_batch(chat_messages(spark, root), serving_root)


def batch_peak_word_rate_serving(spark: SparkSession, root: str) -> DataFrame:
    """10-minute word peaks written to the batch serving table, read back as its view."""
    path = batch.serving_paths(f"{job_folder(spark, 'batch_peak_word_rate_serving')}/serving")["wordcount_batch"]
    serving.serve_batch(batch.peak_rate_of_messages(chat_messages(spark, root)), path)
    return views.current_values(serving.read_serving(spark, path, "wordcount_batch"), ["channel", "timestamp"], "wordcount")


def batch_top_users_serving(spark: SparkSession, root: str) -> DataFrame:
    """Top three users per channel written to the batch serving table, read back."""
    path = batch.serving_paths(f"{job_folder(spark, 'batch_top_users_serving')}/serving")["msgperuser_batch"]
    serving.serve_batch(batch.top_users_of_messages(chat_messages(spark, root)), path)
    return serving.read_serving(spark, path, "msgperuser_batch")


def batch_top_words_serving(spark: SparkSession, root: str) -> DataFrame:
    """Top five words per channel written to the batch serving table, read back."""
    path = batch.serving_paths(f"{job_folder(spark, 'batch_top_words_serving')}/serving")["wordfreq_batch"]
    serving.serve_batch(batch.top_words_of_messages(chat_messages(spark, root)), path)
    return serving.read_serving(spark, path, "wordfreq_batch")


def rankings_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The three batch serving tables as one report: ``report, channel, item, value``."""
    peaks = serving.read_serving(spark, paths["wordcount_batch"], "wordcount_batch").select(
        F.lit("peak_word_rate").alias("report"), "channel",
        F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("item"), F.col("wordcount").alias("value"),
    )
    users = serving.read_serving(spark, paths["msgperuser_batch"], "msgperuser_batch").select(
        F.lit("top_users").alias("report"), "channel", F.col("user").alias("item"), F.col("msgcount").alias("value")
    )
    top = serving.read_serving(spark, paths["wordfreq_batch"], "wordfreq_batch").select(
        F.lit("top_words").alias("report"), "channel", F.col("word").alias("item"), F.col("count").alias("value")
    )
    return peaks.unionByName(users).unionByName(top)


def batch_rankings_job(spark: SparkSession, root: str) -> DataFrame:
    """The batch job: rank all messages and write the three batch serving tables."""
    return rankings_report(spark, _ranked_to_serving(spark, root, "batch_rankings_job"))


SERVING_RERUN_CUT = "2024-06-14 20:00:00"


def serving_overwrite_rerun(spark: SparkSession, root: str, cut: str = SERVING_RERUN_CUT) -> DataFrame:
    """Rank words over messages before ``cut``, then over all messages in
    overwrite mode; the table then holds only the second run's rows."""
    path = batch.serving_paths(f"{job_folder(spark, 'serving_overwrite_rerun')}/serving")["wordfreq_batch"]
    messages = chat_messages(spark, root)
    early = messages.where(F.col("timestamp") < F.lit(cut).cast("timestamp"))
    serving.serve_batch(batch.top_words_of_messages(early), path)
    serving.serve_batch(batch.top_words_of_messages(messages), path, mode="overwrite")
    return serving.read_serving(spark, path, "wordfreq_batch")


def channel_chatter_overlap(spark: SparkSession, root: str, min_shared: int = 20) -> DataFrame:
    """Channel pairs sharing at least ``min_shared`` chatters, with Jaccard similarity."""
    return activity.channel_chatter_overlap(chat_messages(spark, root), min_shared)


def word_rate_spikes(spark: SparkSession, root: str, lookback_minutes: int = 10, factor: float = 3.0,
                     min_words: int = 20) -> DataFrame:
    """Channel-minutes where chat suddenly speeds up against the trailing average."""
    return activity.word_rate_spikes(words_per_minute(spark, root), lookback_minutes, factor, min_words)


def engagement_per_viewer(spark: SparkSession, root: str) -> DataFrame:
    """Words typed per viewer and minute, following each channel's audience."""
    return activity.engagement_per_viewer(words_per_minute(spark, root), read_table(spark, root, "viewer_samples"))


def trending_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Each hour's words that gained most in share of all chat."""
    return activity.trending_words(_content_words(spark, root), k)


# --- audiences -----------------------------------------------------------------------

def chatter_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of a channel's new chatters come back on later evenings of the week."""
    return audience.chatter_retention(week_messages(spark, root))


def channel_communities(spark: SparkSession, root: str, min_shared: int = 20) -> DataFrame:
    """Channels grouped by the chatters they shared over the week."""
    return audience.channel_communities(week_messages(spark, root), min_shared)


def chat_sessions(spark: SparkSession, root: str, gap: str = "10 minutes") -> DataFrame:
    """When each chatter joined and left the conversation in each channel, and how much they wrote."""
    return audience.chat_sessions(chat_messages(spark, root), gap)


def audience_flow(spark: SparkSession, root: str, min_moved: int = 3) -> DataFrame:
    """Groups of chatters who leave one channel for another within minutes."""
    return audience.audience_flow(chat_messages(spark, root), min_moved)


def sketch_rollup(spark: SparkSession, root: str, first_hour: str | None = None, end_hour: str | None = None) -> DataFrame:
    """Distinct chatters and top words per channel for a range of hours, from hourly summaries of the week."""
    table = f"{job_folder(spark, 'sketch_rollup')}/hours"
    summaries.store_hours(summaries.summarize_hours(week_messages(spark, root)), table)
    return summaries.read_range(spark, table, first_hour, end_hour)
