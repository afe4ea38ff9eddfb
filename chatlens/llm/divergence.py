"""Quality rules from how far a text's histograms lie from those of its language.

Two histograms describe a text: its characters by class, and its words as the language's most
common words and the rest.  Their Jensen-Shannon distance to the same histograms of all texts in
the language tells prose from shouting, symbol noise, tables and word lists.  All of it is built-in
column functions: one scan learns the references, another judges every text in its own row."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.frames import packed, saved

WHITE_SPACE = "\t\n\x0b\x0c\r"
"""What parts words beside the space."""
CLASSES = {
    "upper": r"\p{Lu}+",
    "stop": r"[.,;:?'\"()\-]+",
    "digit": r"\p{N}+",
    "letter": r"\p{L}+",
}
"""Character classes beside lower-case letters and white space, and all that is in none."""


class Rules(NamedTuple):
    """Limits of the quality rules.

    A distance is judged only from ``least_words`` (``least_chars``) on, and after taking off what
    chance alone adds to the divergence of so short a text."""

    least_words: int = 50
    least_chars: int = 200
    word_distance: float = 0.25
    class_distance: float = 0.25


def _words(text: Column) -> Column:
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _without_prose(text: Column) -> Column:
    """The few characters that are neither lower-case letters nor white space."""
    return F.regexp_replace(text, r"[\p{Ll}\s]+", "")


def _class_counts(chars: Column, rest: Column) -> Column:
    """Characters of each class: each is cut out of what the classes before left."""
    counts = [chars - F.char_length(rest)]
    for pattern in CLASSES.values():
        left = F.regexp_replace(rest, pattern, "")
        counts.append(F.char_length(rest) - F.char_length(left))
        rest = left
    return F.array(*counts, F.char_length(rest))


def language_profiles(docs: DataFrame, common: int = 20, least_share: float = 0.001) -> DataFrame:
    """Reference histograms of every language in ``docs`` (``lang``, ``text``).

    Returns ``profile`` (the language), ``classes`` (share of each character class), ``words`` (the
    ``common`` most frequent ones) and ``shares`` (theirs, then that of all others).  Languages
    with less than ``least_share`` of all characters get no row of their own, so there are at most
    ``1 / least_share`` + 1 rows; the row of the null language covers all texts and stands in."""
    texts = docs.select("lang", F.coalesce("text", F.lit("")).alias("text"))
    size = len(CLASSES) + 2
    of_all = F.explode(F.array_distinct(F.array("lang", F.lit(None).cast("string")))).alias("profile")
    classes = texts.select("lang", F.char_length("text").alias("chars"), _without_prose(F.col("text")).alias("rest"))
    classes = classes.select("lang", _class_counts(F.col("chars"), F.col("rest")).alias("n")).groupBy("lang").agg(
        F.array(*[F.sum(F.col("n")[i]) for i in range(size)]).alias("n"))
    classes = classes.select(of_all, "n").groupBy("profile").agg(
        F.array(*[F.sum(F.col("n")[i]) for i in range(size)]).alias("n"))
    classes = classes.withColumn("chars", F.aggregate("n", F.lit(0).cast("long"), lambda a, x: a + x))

    counts = texts.select("lang", F.explode(_words(F.lower("text"))).alias("word")).groupBy("lang", "word").count()
    counts = saved(counts.select(of_all, "word", "count").groupBy("profile", "word").agg(F.sum("count").alias("count")))
    totals = counts.groupBy("profile").agg(F.sum("count").alias("total"))
    rank = F.row_number().over(Window.partitionBy("profile").orderBy(F.desc("count"), "word"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= common).groupBy("profile").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top"))
    found = classes.withColumnRenamed("profile", "of").join(top, F.col("of").eqNullSafe(F.col("profile")), "left").drop("profile")
    found = found.join(totals, F.col("of").eqNullSafe(F.col("profile")), "left").drop("profile")
    whole = classes.where("profile is null").select(F.col("chars").alias("all_chars"))
    share = F.transform("top.count", lambda n: n / F.col("total"))
    rest = F.lit(1.0) - F.aggregate(share, F.lit(0.0), lambda a, x: a + x)
    return found.join(F.broadcast(whole), F.expr("of is null or chars >= all_chars * {}".format(least_share))).select(
        F.col("of").alias("profile"),
        F.transform("n", lambda n: F.when(F.col("chars") > 0, n / F.col("chars")).otherwise(0.0)).alias("classes"),
        F.coalesce("top.word", F.array().cast("array<string>")).alias("words"),
        F.coalesce(F.concat(share, F.array(rest)), F.array(F.lit(1.0))).alias("shares"),
    )


def _divergence(one: Column, other: Column) -> Column:
    """Jensen-Shannon divergence of two histograms, in bits (0 to 1)."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = F.zip_with(one, other, lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)


def _distance(counts: Column, shares: Column, total: Column) -> Column:
    """Distance of a sample of ``total`` to a reference, less the divergence expected by chance."""
    sample = F.transform(counts, lambda n: n / total)
    chance = (F.size(shares) - 1) / (total * (8 * 0.6931))
    return F.when(total > 0, F.sqrt(F.greatest(F.lit(0.0), _divergence(sample, shares) - chance)))


def judge_quality(docs: DataFrame, profiles: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Each row as ``document`` with ``quality``: counts, distances and the verdict ``kept``.

    Kept are texts of at least 50 words with at most half of them in repeated three-word
    stretches, whose distances are within ``rules``.  Null texts count as empty and are not kept.
    A text whose language is null or has no profile is compared with that of all texts.  Word
    equality in repeats rests on 64-bit hashes."""
    rows = packed(docs).withColumn("text", F.coalesce("document.text", F.lit("")))
    profiles = F.broadcast(profiles)
    known = profiles.where("profile is not null").withColumnRenamed("profile", "lang")
    spare = profiles.where("profile is null").select(*[F.col(c).alias(f"all_{c}") for c in ("classes", "words", "shares")])
    rows = rows.withColumn("lang", F.col("document.lang")).join(known, "lang", "left").join(spare, how="left")
    rows = rows.select("document", "text", *[F.coalesce(c, f"all_{c}").alias(c) for c in ("classes", "words", "shares")])
    rows = rows.withColumn("longest", F.coalesce(F.array_max(F.transform("words", lambda w: F.char_length(w))), F.lit(0)))

    rows = rows.withColumns({
        "words_found": _words(F.col("text")),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "rest": _without_prose(F.col("text")),
        "chars": F.char_length("text"),
    })
    rows = rows.withColumns({
        "hashes": F.transform("words_found", lambda w: F.xxhash64(w)),
        "short": F.filter("words_found", lambda w: F.char_length(w) <= F.col("longest")),
        "word_chars": F.aggregate("words_found", F.lit(0).cast("long"), lambda a, w: a + F.char_length(w)),
        "n_classes": _class_counts(F.col("chars"), F.col("rest")),
    })
    rows = rows.withColumns({
        "places": F.filter(F.transform("short", lambda w: F.array_position("words", F.lower(w))), lambda i: i > 0),
        "grams": F.transform(F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - 2, F.lit(0))),
                             lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2))),
    })
    # Equal stretches are neighbours once sorted; only texts that have some are sorted.
    ordered = F.sort_array(F.transform("grams", lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))
    rows = rows.withColumn("ordered", F.when(F.size(F.array_distinct("grams")) < F.size("grams"), ordered))
    twice = F.filter("ordered", lambda x, i: (x.gram == F.get("ordered", i + 1).gram) | F.coalesce(
        x.gram == F.get("ordered", F.when(i > 0, i - 1)).gram, F.lit(False)))
    rows = rows.withColumn("twice", F.sort_array(F.transform(twice, lambda x: x["at"])))
    covered = F.aggregate(F.transform("twice", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("twice", i + 1) - at, F.lit(3)))),
                          F.lit(0), lambda a, x: a + x)
    n_words = F.size("hashes")
    counted = F.transform(F.sequence(F.lit(1), F.size("words")),
                          lambda k: F.size("places") - F.size(F.array_remove("places", k.cast("long"))))
    counted = F.when(F.size("words") > 0, counted).otherwise(F.array().cast("array<int>"))
    rows = rows.select(
        "document",
        n_words.cast("long").alias("n_words"),
        "word_chars",
        (F.char_length("rest") - F.char_length(F.regexp_replace("rest", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        "chars",
        _distance(F.col("n_classes"), F.col("classes"), F.col("chars")).alias("class_distance"),
        _distance(F.concat(counted, F.array(n_words - F.size("places"))), F.col("shares"), n_words).alias("word_distance"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    strange = ((F.col("chars") >= rules.least_chars) & (F.col("class_distance") > rules.class_distance)) | (
        (F.col("n_words") >= rules.least_words) & (F.col("word_distance") > rules.word_distance))
    return rows.select("document", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance",
        failed.alias("base_failed"), (~failed & ~F.coalesce(strange, F.lit(False))).alias("kept")).alias("quality"))
