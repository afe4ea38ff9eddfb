"""Running totals that go on from recorded history instead of from zero.

The history is one more source of the running aggregate, so its checkpoint knows that it was
counted, and no trigger has to look it up again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.operators import views
from chatlens.sources import serving
from chatlens.streaming import live

TOTALS = {"wordfreq": live.word_totals, "msgperuser": live.user_totals}


def start_totals(spark: SparkSession, past: DataFrame, replay: DataFrame, records: DataFrame,
                 cfg: live.LiveConfig) -> dict[str, StreamingQuery]:
    """Keep word and user totals of ``past`` and live topic ``records`` in the serving tables.

    ``past`` is a table of earlier records and ``replay`` the same as a stream, which should come whole
    in its first trigger.  Totals of ``past`` are served before the stream starts, into tables that hold
    nothing yet.  After a restart the checkpoints go on, and the history is not counted again.  Views show
    a key's largest value, so none falls while the stream catches up."""
    live.use_state_store(spark, cfg)
    before, both = live.clean_messages(past), live.clean_messages(replay.unionByName(records))
    for table, totals in TOTALS.items():
        serving.empty_table(spark, cfg.serving(table), table)
        if serving.read_serving(spark, cfg.serving(table), table).isEmpty():
            serving.serve_batch(totals(before, cfg), cfg.serving(table))
    return {
        table: serving.serve_stream(
            totals(both, cfg), cfg.serving(table), cfg.checkpoint(table), cfg.totals_trigger,
            files_per_trigger=cfg.serving_files_per_trigger, compact_every=cfg.serving_compact_every)
        for table, totals in TOTALS.items()
    }


def read_totals(spark: SparkSession, cfg: live.LiveConfig) -> DataFrame:
    """Both tables' current values: ``total`` (``words`` or ``users``), ``channel``, ``item``, ``value``."""
    words = views.word_leaderboard(serving.read_serving(spark, cfg.serving("wordfreq"), "wordfreq"), ordered=False)
    users = views.user_leaderboard(serving.read_serving(spark, cfg.serving("msgperuser"), "msgperuser"), ordered=False)
    named = lambda rows, total: rows.toDF("channel", "item", "value").select(F.lit(total).alias("total"), "channel", "item", "value")
    return named(words, "words").unionByName(named(users, "users"))
