"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import corpus_pipeline

from postlens.llm.common import read_table


def test_stages_keep_the_columns_and_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = read_table(spark, folder, "documents")
    columns, before = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.keep(stage(spark, docs, folder))
        assert docs.dtypes == columns
        after = docs.count()
        assert after == before if name == "lines" else after > before / 2
        before = after


def test_odd_and_missing_documents(spark, table, odd_rows, tmp_path):
    labels = spark.createDataFrame([(4, 1, 0), (5, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, "not in any of the documents here"), (None, None)], "item_id long, text string")
    for name, frame in (("labels", labels), ("benchmark", benchmark)):
        frame.write.parquet(f"{tmp_path}/{name}.parquet")
    for rows in (odd_rows, []):
        docs = table(rows)
        for _, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.keep(stage(spark, docs, str(tmp_path)))
        assert docs.columns == table([]).columns
