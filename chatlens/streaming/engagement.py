"""Live engagement: words typed per viewer, from the chat stream and the stream of viewer samples.

Both streams are archived on their own, so neither can hold the other back.  A third query follows both
archives.  Whenever one has grown, it writes the minutes that both have passed since the last ones
written.  It keeps each channel's latest sample up to there, so it never reads older samples again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.operators.activity import engagement_per_viewer
from chatlens.sources import files
from chatlens.sources.archive import ARCHIVE_SCHEMAS, archive_stream, read_archive
from chatlens.sources.layout import attempt_path, latest_attempts
from chatlens.streaming import live

SAMPLES = "stream_id bigint, user_login string, sampled_at timestamp, viewer_count bigint"
ENGAGEMENT = "channel string, timestamp timestamp, wordcount bigint, viewers bigint, words_per_viewer double"


def _earlier(spark: SparkSession, path: str, schema: str, epoch: int | None = None) -> DataFrame:
    """What finished batches (before ``epoch``) wrote, the newest attempt at each."""
    if not files.find(spark, f"{path}/batch=*/attempt=*/_SUCCESS"):
        return spark.createDataFrame([], f"{schema}, batch int")
    rows = latest_attempts(spark.read.parquet(path))
    return rows if epoch is None else rows.where(F.col("batch") < epoch)


def write_passed_minutes(spark: SparkSession, cfg: live.LiveConfig, epoch: int) -> None:
    """Write the minutes that both archives have passed and no earlier batch has written."""
    last_samples = _earlier(spark, f"{cfg.root}/latest_samples", SAMPLES, epoch)
    carried = last_samples.agg(F.max("batch"), F.max("sampled_at")).first()
    written = _earlier(spark, cfg.archive("engagement"), ENGAGEMENT, epoch).agg(F.max("timestamp")).first()[0]
    samples = spark.read.schema(SAMPLES).parquet(cfg.archive("viewer_samples"))
    reached = samples.agg(F.max("sampled_at")).first()[0]
    minutes = read_archive(spark, cfg.archive(""), "words_per_minute").where(
        F.col("channel").isNotNull() & (F.col("timestamp") + F.expr("interval 1 minute") <= F.lit(reached)))
    if written is not None:
        minutes = minutes.where(F.col("timestamp") > F.lit(written))
    if carried[0] is not None:
        samples = samples.where(F.col("sampled_at") >= F.lit(carried[1])).unionByName(
            last_samples.where(F.col("batch") == carried[0]).drop("batch"))
    passed = minutes.agg(F.max("timestamp")).first()[0]
    if passed is None:
        return
    engagement_per_viewer(minutes, samples).write.mode("append").parquet(attempt_path(cfg.archive("engagement"), epoch))
    # The next minutes end after this one, so they need its channels' latest samples and newer ones.
    latest = samples.where(F.col("sampled_at") < F.lit(passed) + F.expr("interval 1 minute")).groupBy("user_login").agg(
        F.max(F.struct("sampled_at", "viewer_count", "stream_id")).alias("s"))
    latest.select("s.stream_id", "user_login", "s.sampled_at", "s.viewer_count").write.mode("append").parquet(
        attempt_path(f"{cfg.root}/latest_samples", epoch))


def start_inputs(records: DataFrame, samples: DataFrame, cfg: live.LiveConfig) -> dict[str, StreamingQuery]:
    """Archive the closed word rates of the topic, and all viewer samples."""
    rate = live.word_rate(live.clean_messages(records), cfg)
    return {
        "words_per_minute": archive_stream(rate, cfg.archive("words_per_minute"), cfg.checkpoint("archive_words_per_minute"), cfg.word_rate_trigger),
        "viewer_samples": archive_stream(samples, cfg.archive("viewer_samples"), cfg.checkpoint("archive_viewer_samples"), cfg.word_rate_trigger),
    }


def start_engagement(spark: SparkSession, cfg: live.LiveConfig) -> StreamingQuery:
    """Follow both archives and append each minute once, after both streams have passed it."""
    grown = [spark.readStream.schema(schema).parquet(cfg.archive(name)).select(F.lit(name).alias("archive"))
             for name, schema in (("words_per_minute", ARCHIVE_SCHEMAS["words_per_minute"]), ("viewer_samples", SAMPLES))]
    return grown[0].union(grown[1]).writeStream.option("checkpointLocation", cfg.checkpoint("engagement")).trigger(
        **cfg.word_rate_trigger).foreachBatch(lambda batch, epoch: write_passed_minutes(batch.sparkSession, cfg, epoch)).start()


def read_engagement(spark: SparkSession, cfg: live.LiveConfig) -> DataFrame:
    """``channel, timestamp, wordcount, viewers, words_per_viewer`` of all minutes written."""
    return _earlier(spark, cfg.archive("engagement"), ENGAGEMENT).drop("batch")
