"""The corpus pipeline on repeated rows and rows without an id."""

from collections import Counter, defaultdict

import corpus_pipeline
from chatlens.llm.packing import token_pieces
from tests.llm.corpus import docs, sentence


def test_one_of_each_group_of_copies_stays_whole(spark, scratch):
    texts = [sentence(300 + i, 90) for i in range(12)]  # made up, as are their ids
    ids = [[5, 5], [None, None], [None, 7], [9, 8, 8], [11, 11, None], *([20 + i] for i in range(7))]
    made = [(i, text, "en", "web", len(text), 1, 1.0, 1) for text, own in zip(texts, ids, strict=True) for i in own]
    made += [(20, texts[0] + " more", "en", "web", 1, 1, 1.0, 1), (30, None, "en", "web", 0, 1, 1.0, 1), (30, None, "en", "web", 0, 1, 1.0, 1)]
    docs(spark, made).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20, 27)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    kept = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch)
    assert kept.columns == docs(spark).columns
    first = [5, None, 7, 8, 11, *range(20, 27)]
    assert Counter(row.doc_id for row in kept.collect()) == Counter([*first, 30, 30])

    packed = defaultdict(int)
    for row in corpus_pipeline.run(spark, scratch).collect():
        packed[row.doc_id, row.length] += 1
    whole = spark.createDataFrame(list(zip(first, texts, strict=True)), "doc_id long, text string")
    assert {(row.doc_id, row.length) for row in token_pieces(whole).collect()} | {(30, 1)} == packed.keys()
