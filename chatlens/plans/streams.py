"""Named streaming queries over a recorded chat topic.

Each one replays the ``chat_wire`` table under ``root`` as a stream of topic
records, runs the live job's query with ``availableNow`` (every available
record, then stop), with checkpoints, serving tables and archive in a fresh
folder under the session's checkpoint folder, and returns what the sink holds
afterwards.  Against Kafka the same functions run with processing-time
triggers; see ``chatlens.streaming.live``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import messages as msg
from chatlens.operators import views
from chatlens.plans import batch, repair
from chatlens.plans.queries import LIVE_CHANNELS, LIVE_GAME_ID, LIVE_LANGUAGE, channel_selection, rankings_report
from chatlens.session import job_folder, use_utc
from chatlens.sources import archive, quarantine, serving, wire
from chatlens.sources.tables import read_table, stream_path, table_path
from chatlens.streaming import engagement, history, live, resends

AVAILABLE_NOW = {"availableNow": True}


def sample_stream(spark: SparkSession, root: str, **options) -> DataFrame:
    """The viewer samples under ``root`` replayed as a stream."""
    path = stream_path(table_path(root, "viewer_samples"))
    return spark.readStream.schema(engagement.SAMPLES).options(**options).parquet(path)


def topic_stream(spark: SparkSession, root: str, **options) -> DataFrame:
    """The recorded topic under ``root`` replayed as a stream of records."""
    use_utc(spark)
    return wire.read_wire_stream(spark, table_path(root, "chat_wire"), "parquet", **options)


def job_config(spark: SparkSession, name: str) -> live.LiveConfig:
    """A live-job configuration in a fresh job folder, every query on ``availableNow``."""
    return live.LiveConfig(job_folder(spark, name)).all_triggers(AVAILABLE_NOW)


def _serve(spark: SparkSession, cfg: live.LiveConfig, table: str, rows: DataFrame, trace: str | None = None) -> str:
    path = cfg.serving(table)
    serving.empty_table(spark, path, table)
    query = serving.serve_stream(rows, path, cfg.checkpoint(table), AVAILABLE_NOW, trace=trace,
                                 compact_every=cfg.serving_compact_every)
    query.awaitTermination()
    return path


def live_word_rate_serving(spark: SparkSession, root: str) -> DataFrame:
    """Words per channel-minute kept current in the serving table; its view after the input."""
    cfg = job_config(spark, "live_word_rate_serving")
    messages = live.clean_messages(topic_stream(spark, root))
    path = _serve(spark, cfg, "wordcount", live.word_rate(messages, cfg))
    return views.word_count_series(serving.read_serving(spark, path, "wordcount"))


def serve_word_totals(spark: SparkSession, records: DataFrame, cfg: live.LiveConfig) -> DataFrame:
    """Run the running word-total stream over ``records`` until caught up and
    return the serving view.  Calling it again with the same ``cfg`` resumes
    from the checkpoint and keeps adding to the same serving table."""
    messages = live.clean_messages(records)
    path = _serve(spark, cfg, "wordfreq", live.word_totals(messages, cfg))
    return views.word_leaderboard(serving.read_serving(spark, path, "wordfreq"), ordered=False)


def live_word_totals_serving(spark: SparkSession, root: str) -> DataFrame:
    """Running word totals per channel in the serving table; its view after the input."""
    cfg = job_config(spark, "live_word_totals_serving")
    return serve_word_totals(spark, topic_stream(spark, root), cfg)


def live_user_totals_serving(spark: SparkSession, root: str) -> DataFrame:
    """Running message counts per channel and user; the serving view after the input."""
    cfg = job_config(spark, "live_user_totals_serving")
    messages = live.clean_messages(topic_stream(spark, root))
    path = _serve(spark, cfg, "msgperuser", live.user_totals(messages, cfg))
    return views.user_leaderboard(serving.read_serving(spark, path, "msgperuser"), ordered=False)


def live_selected_word_totals(spark: SparkSession, root: str, game_id: int | None = LIVE_GAME_ID,
                              language: str | None = LIVE_LANGUAGE, first: int = LIVE_CHANNELS) -> DataFrame:
    """Running word totals of the selected channels only.

    The selection is made once, at start: at most ``first`` logins, a bounded
    list that becomes a hash-set filter on the stream.
    """
    cfg = job_config(spark, "live_selected_word_totals")
    logins = [r.user_login for r in channel_selection(spark, root, game_id, language, first).collect()]
    messages = live.restrict_stream(live.clean_messages(topic_stream(spark, root)), logins)
    path = _serve(spark, cfg, "wordfreq", live.word_totals(messages, cfg))
    return views.word_leaderboard(serving.read_serving(spark, path, "wordfreq"), ordered=False)


def _archive(spark: SparkSession, cfg: live.LiveConfig, dataset: str, rows: DataFrame) -> DataFrame:
    query = archive.archive_stream(rows, cfg.archive(dataset), cfg.checkpoint(f"archive_{dataset}"), AVAILABLE_NOW)
    query.awaitTermination()
    return archive.read_archive(spark, cfg.archive(""), dataset)


def archive_word_rate(spark: SparkSession, root: str) -> DataFrame:
    """Closed channel-minute word sums appended once to the archive."""
    cfg = job_config(spark, "archive_word_rate")
    messages = live.clean_messages(topic_stream(spark, root))
    return _archive(spark, cfg, "words_per_minute", live.word_rate(messages, cfg))


def archive_word_windows(spark: SparkSession, root: str) -> DataFrame:
    """Closed 5-minute word counts per channel appended to the archive."""
    cfg = job_config(spark, "archive_word_windows")
    messages = live.clean_messages(topic_stream(spark, root))
    return _archive(spark, cfg, "word_windows", live.word_windows(messages, cfg))


def archive_user_windows(spark: SparkSession, root: str) -> DataFrame:
    """Closed 5-minute message counts per channel and user appended to the archive."""
    cfg = job_config(spark, "archive_user_windows")
    messages = live.clean_messages(topic_stream(spark, root))
    return _archive(spark, cfg, "user_windows", live.user_windows(messages, cfg))


def archive_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded, cleaned message appended to the archive, late ones included."""
    cfg = job_config(spark, "archive_messages")
    return _archive(spark, cfg, "messages", live.clean_messages(topic_stream(spark, root)))


def _outputs_report(spark: SparkSession, cfg: live.LiveConfig) -> DataFrame:
    parts = []
    for table in ("wordcount", "wordfreq", "msgperuser"):
        rows = serving.read_serving(spark, cfg.serving(table), table)
        parts.append(rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(f"serving/{table}").alias("output"), "rows"))
    for dataset in archive.ARCHIVE_SCHEMAS:
        rows = archive.read_archive(spark, cfg.archive(""), dataset)
        parts.append(rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(f"archive/{dataset}").alias("output"), "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def live_chat_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole live job (three serving and four archive queries) over the
    recorded topic; returns the row count each output holds afterwards."""
    cfg = job_config(spark, "live_chat_job")
    for table in ("wordcount", "wordfreq", "msgperuser"):
        serving.empty_table(spark, cfg.serving(table), table)
    live.await_all(live.start_live(spark, topic_stream(spark, root), cfg))
    return _outputs_report(spark, cfg)


def stream_decode_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Validate records as they stream in; returns each record's partition,
    offset and status as routed to the message table or the quarantine."""
    folder = job_folder(spark, "stream_decode_quarantine")
    checked = msg.decode_with_status(topic_stream(spark, root), keep=["partition", "offset", "received_at"])
    routed = f"{folder}/routed"
    quarantine.route_stream(checked, routed, f"{folder}/checkpoint").awaitTermination()
    passed = quarantine.read_messages(spark, routed).select("partition", "offset", F.lit(msg.STATUS_OK).alias("status"))
    held = quarantine.read_quarantine(spark, routed).select("partition", "offset", "status")
    return passed.unionByName(held)


def live_update_trace(spark: SparkSession, root: str) -> DataFrame:
    """The word-rate stream in update mode, recording trigger by trigger the
    changed channel-minute sums written to the serving table."""
    cfg = job_config(spark, "live_update_trace")
    trace = f"{cfg.root}/trace"
    messages = live.clean_messages(topic_stream(spark, root))
    _serve(spark, cfg, "wordcount", live.word_rate(messages, cfg), trace=trace)
    return serving.read_trace(spark, trace).select("batch", "channel", "timestamp", "wordcount")


def _rank_archived_windows(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """Fill the archives from the topic, decoding it once, and write the rankings of their windows."""
    cfg = job_config(spark, name)
    live.await_all({"messages": live.start_message_archive(topic_stream(spark, root), cfg)})
    live.await_all(live.start_archive(live.archived_message_stream(spark, cfg), cfg, include_messages=False))
    return batch.write_rankings(batch.rank_archive(spark, cfg.archive("")), f"{cfg.root}/serving")


def archive_rankings_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic into the windowed archive, then rank the archived windows
    in batch: 10-minute word peaks, top three users and top five words."""
    return rankings_report(spark, _rank_archived_windows(spark, root, "archive_rankings_refresh"))


def rankings_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """The same rankings as typed rows: ``ranking, channel, item, window_start, value``."""
    paths = _rank_archived_windows(spark, root, "rankings_from_archive")
    none, parts = F.lit(None), []
    for ranking, table, item, start in (("word_rate", "wordcount_batch", none, F.col("timestamp")),
                                        ("users", "msgperuser_batch", F.col("user"), none), ("words", "wordfreq_batch", F.col("word"), none)):
        rows = serving.read_serving(spark, paths[table], table)
        parts.append(rows.select(F.lit(ranking).alias("ranking"), "channel", item.cast("string").alias("item"),
                                 start.cast("timestamp").alias("window_start"), F.col(rows.columns[-1]).alias("value")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def live_job_decode_once(spark: SparkSession, root: str) -> DataFrame:
    """The live job with one reader of the topic; all six aggregates as one table:
    ``output, channel, item, window_start, value``."""
    return live_outputs(spark, topic_stream(spark, root), job_config(spark, "live_job_decode_once"))


def live_outputs(spark: SparkSession, records: DataFrame, cfg: live.LiveConfig) -> DataFrame:
    """Run the live job until it has caught up with ``records``.  Calling it again with the same
    ``cfg`` resumes all queries from their checkpoints."""
    for table in ("wordcount", "wordfreq", "msgperuser"):
        serving.empty_table(spark, cfg.serving(table), table)
    live.await_all(live.start_live(spark, records, cfg))
    archived = repair.archived_windows(spark, cfg, {
        "words_per_minute": "archive_word_rate", "word_windows": "archive_word_windows", "user_windows": "archive_user_windows"})
    served = lambda table: serving.read_serving(spark, cfg.serving(table), table)
    rate = views.word_count_series(served("wordcount"))
    out = archived.withColumnRenamed("archive", "output").unionByName(rate.select(
        F.lit("live_word_rate_serving").alias("output"), "channel", F.lit(None).cast("string").alias("item"),
        F.col("timestamp").alias("window_start"), F.col("wordcount").alias("value")))
    for output, rows in (("live_word_totals_serving", views.word_leaderboard(served("wordfreq"), ordered=False)),
                         ("live_user_totals_serving", views.user_leaderboard(served("msgperuser"), ordered=False))):
        channel, item, value = rows.columns
        out = out.unionByName(rows.select(F.lit(output).alias("output"), channel, F.col(item).alias("item"),
                                          F.lit(None).cast("timestamp").alias("window_start"), F.col(value).alias("value")))
    return out


def message_archive_by_date(spark: SparkSession, root: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Archive the week's messages in one folder per event day; the rows of a range of days, or all."""
    cfg = replace(job_config(spark, "message_archive_by_date"), archive_by_day=True)
    use_utc(spark)
    records = wire.read_wire_stream(spark, table_path(root, "chat_wire_week"), "parquet")
    live.start_message_archive(records, cfg).awaitTermination()
    rows = archive.read_archive(spark, cfg.archive(""), "messages", first_day, last_day)
    return archive.with_event_date(rows, "messages").select(archive.DATE_COLUMN, *rows.columns)


def stream_resend_dedup(spark: SparkSession, root: str, delay: str = "10 minutes") -> DataFrame:
    """The topic as it streams in, each payload passed on once; the cleaned records."""
    folder = job_folder(spark, "stream_resend_dedup")
    resends.pass_on_once(topic_stream(spark, root), f"{folder}/clean", f"{folder}/checkpoint", delay).awaitTermination()
    return resends.read_passed_on(spark, f"{folder}/clean")


def live_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Words typed per viewer for each closed minute, from the topic and the viewer samples as streams."""
    cfg = job_config(spark, "live_engagement")
    live.await_all(engagement.start_inputs(topic_stream(spark, root), sample_stream(spark, root), cfg))
    engagement.start_engagement(spark, cfg).awaitTermination()
    return engagement.read_engagement(spark, cfg)


def live_totals_with_history(spark: SparkSession, root: str) -> DataFrame:
    """Word and user totals that start from the week before and are kept current from the topic."""
    cfg = job_config(spark, "live_totals_with_history")
    use_utc(spark)
    replay = wire.read_wire_stream(spark, table_path(root, "chat_wire_week"), "parquet")
    week = read_table(spark, root, "chat_wire_week")
    live.await_all(history.start_totals(spark, week, replay, topic_stream(spark, root), cfg))
    return history.read_totals(spark, cfg)
