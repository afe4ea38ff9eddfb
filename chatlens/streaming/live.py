"""The live job: chat topic records in, serving tables and archive out.

One decode-and-clean plan feeds seven streaming queries:

* serving, update mode: words per channel-minute (1-minute window, 1-minute
  watermark), running word totals and running user totals;
* archive, append mode: words per channel-minute, words per 5-minute window
  and messages per user and 5-minute window (2-minute watermark), and every
  cleaned message.

Each query has its own checkpoint, so each resumes where it stopped and none
can hold another back.  Running totals keep one state row per key forever;
on large deployments use the RocksDB state store (``state_store="rocksdb"``).
By default the message archive is the only reader of the topic, and the other six
queries stream from its committed files (see ``start_live``).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.functions.text import STOP_WORDS
from chatlens.operators import messages as msg
from chatlens.operators import metrics, words
from chatlens.sources.archive import ARCHIVE_SCHEMAS, DATE_COLUMN, archive_stream, with_event_date
from chatlens.sources.serving import serve_stream

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class LiveConfig:
    """Where the live job writes and how often each query fires."""

    root: str
    word_rate_window: str = "1 minute"
    word_rate_delay: str = "1 minute"
    windows: str = "5 minutes"
    windows_delay: str = "2 minutes"
    word_rate_trigger: dict = field(default_factory=lambda: {"processingTime": "1 minute"})
    totals_trigger: dict = field(default_factory=lambda: {"processingTime": "5 minutes"})
    archive_trigger: dict = field(default_factory=lambda: {"processingTime": "5 minutes"})
    stop_words: tuple[str, ...] = STOP_WORDS
    state_store: str | None = None
    archive_by_day: bool = False
    decode_once: bool = True
    serving_files_per_trigger: int | None = None
    serving_compact_every: int | None = None

    def serving(self, table: str) -> str:
        return f"{self.root}/serving/{table}"

    def archive(self, dataset: str) -> str:
        return f"{self.root}/archive/{dataset}"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query}"

    def all_triggers(self, trigger: dict) -> "LiveConfig":
        """The same configuration with every query on one trigger (e.g. availableNow)."""
        return replace(self, word_rate_trigger=trigger, totals_trigger=trigger, archive_trigger=trigger)


def clean_messages(records: DataFrame) -> DataFrame:
    """Decode topic records and clean them: ``timestamp, channel, author, content, word_count``."""
    return msg.normalize_messages(msg.decode_messages(records))


def word_rate(messages: DataFrame, cfg: LiveConfig) -> DataFrame:
    """Words per channel-minute with a counted word; a null channel is a group of its own.
    Every row moves the watermark."""
    rate = metrics.words_per_window(messages, cfg.word_rate_window, cfg.word_rate_delay)
    return rate.where(F.col("wordcount").isNotNull())


def word_totals(messages: DataFrame, cfg: LiveConfig) -> DataFrame:
    """Running occurrences per channel and word, stop words removed; no watermark."""
    return metrics.word_frequencies(words.content_words(messages, cfg.stop_words))


def user_totals(messages: DataFrame, cfg: LiveConfig) -> DataFrame:
    """Running messages per channel and user; no watermark."""
    return metrics.user_activity(messages)


def word_windows(messages: DataFrame, cfg: LiveConfig) -> DataFrame:
    """Occurrences per channel, word and window, with the windowed watermark."""
    # The watermark follows the stop-word filter: a message with no kept word
    # does not move event time forward for this query.
    return metrics.word_frequencies(
        words.content_words(messages, cfg.stop_words), cfg.windows, cfg.windows_delay
    )


def user_windows(messages: DataFrame, cfg: LiveConfig) -> DataFrame:
    """Messages per channel, user and window, with the windowed watermark."""
    return metrics.user_activity(messages, cfg.windows, cfg.windows_delay)


def use_state_store(spark: SparkSession, cfg: LiveConfig) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, commits
    only changes to the checkpoint) when the configuration asks for it."""
    if cfg.state_store == "rocksdb":
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def start_serving(messages: DataFrame, cfg: LiveConfig) -> dict[str, StreamingQuery]:
    """The three update-mode queries that keep the serving tables current."""
    on_table = {"files_per_trigger": cfg.serving_files_per_trigger, "compact_every": cfg.serving_compact_every}
    return {
        "wordcount": serve_stream(
            word_rate(messages, cfg), cfg.serving("wordcount"), cfg.checkpoint("wordcount"),
            cfg.word_rate_trigger, **on_table,
        ),
        "wordfreq": serve_stream(
            word_totals(messages, cfg), cfg.serving("wordfreq"), cfg.checkpoint("wordfreq"),
            cfg.totals_trigger, **on_table,
        ),
        "msgperuser": serve_stream(
            user_totals(messages, cfg), cfg.serving("msgperuser"), cfg.checkpoint("msgperuser"),
            cfg.totals_trigger, **on_table,
        ),
    }


def _archive(rows: DataFrame, dataset: str, cfg: LiveConfig, trigger: dict) -> StreamingQuery:
    partition_by = None
    if cfg.archive_by_day:
        rows = with_event_date(rows, dataset)
        partition_by = [DATE_COLUMN]
    return archive_stream(
        rows, cfg.archive(dataset), cfg.checkpoint(f"archive_{dataset}"), trigger, partition_by=partition_by
    )


def start_archive(messages: DataFrame, cfg: LiveConfig, include_messages: bool = True) -> dict[str, StreamingQuery]:
    """The append-mode queries that fill the archive (laid out by event day when
    ``cfg.archive_by_day`` is set)."""
    queries = {
        "words_per_minute": _archive(word_rate(messages, cfg), "words_per_minute", cfg, cfg.word_rate_trigger),
        "word_windows": _archive(word_windows(messages, cfg), "word_windows", cfg, cfg.archive_trigger),
        "user_windows": _archive(user_windows(messages, cfg), "user_windows", cfg, cfg.archive_trigger),
    }
    if include_messages:
        queries["messages"] = _archive(messages, "messages", cfg, cfg.archive_trigger)
    return queries


def start_message_archive(records: DataFrame, cfg: LiveConfig) -> StreamingQuery:
    """Decode and clean a stream of topic records into the message archive."""
    return _archive(clean_messages(records), "messages", cfg, cfg.word_rate_trigger)


def archived_message_stream(spark: SparkSession, cfg: LiveConfig) -> DataFrame:
    """The message archive read back as a stream of cleaned messages.

    A file stream over a file sink's folder follows the sink's commit log, so it
    sees each committed file once and never a partial one.
    """
    rows = spark.readStream.schema(ARCHIVE_SCHEMAS["messages"]).parquet(cfg.archive("messages"))
    return rows.select(*[c.split()[0] for c in ARCHIVE_SCHEMAS["messages"].split(", ")])


def start_live(spark: SparkSession, records: DataFrame, cfg: LiveConfig) -> dict[str, StreamingQuery]:
    """Start all seven queries over a stream of topic records; returns every handle.

    Only the message archive reads the topic; the six aggregate queries stream from the archive's
    committed files, so every record is fetched and decoded once.  That archive fires as often as the
    word rate, which therefore lags by one more trigger.  Under an ``availableNow`` trigger the archive
    is brought up to date first, so the others see all of it.  Without ``cfg.decode_once`` each query
    reads and decodes the topic itself.
    """
    use_state_store(spark, cfg)
    messages = clean_messages(records)
    if not cfg.decode_once:
        queries = start_serving(messages, cfg)
        queries.update(start_archive(messages, cfg))
        return queries
    feeder = start_message_archive(records, cfg)
    if cfg.word_rate_trigger.get("availableNow"):
        feeder.awaitTermination()
    else:
        _wait_for_first_commit(feeder)
    archived = archived_message_stream(spark, cfg)
    queries = {"messages": feeder}
    queries.update(start_serving(archived, cfg))
    queries.update(start_archive(archived, cfg, include_messages=False))
    return queries


def _wait_for_first_commit(query: StreamingQuery) -> None:
    """Block until a continuously running archive query has committed a batch,
    so that readers of its folder find the sink's log."""
    while query.isActive and query.lastProgress is None:
        query.awaitTermination(1)
    if not query.isActive and query.exception() is not None:
        raise RuntimeError("the message archive query failed") from query.exception()


def await_all(queries: dict[str, StreamingQuery]) -> None:
    """Wait for every query and surface the first failure instead of hiding it."""
    failures = []
    for name, query in queries.items():
        try:
            query.awaitTermination()
        except Exception as exc:
            failures.append((name, exc))
    if failures:
        name, exc = failures[0]
        raise RuntimeError(f"streaming query {name} failed") from exc


def stream_until_caught_up(query: StreamingQuery) -> None:
    """Block until a query has processed everything available, then stop it."""
    query.processAllAvailable()
    query.stop()


def restrict_stream(messages: DataFrame, logins: list[str]) -> DataFrame:
    """Keep messages of a fixed set of channels, chosen once at start."""
    return messages.where(F.col("channel").isin(list(logins)))
