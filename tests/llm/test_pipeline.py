"""The whole pipeline: each stage acts on what the one before kept."""

import corpus_pipeline
from hexscore.llm.near_dedup import near_duplicates


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, rows = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        rows.append(docs.count())
        assert 0.8 * rows[-2] < rows[-1] <= rows[-2], name
    assert rows[-1] < rows[0] and near_duplicates(docs).where("NOT kept").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == rows[-1]
    assert corpus_pipeline.run(spark, folder).count() == packed.count()
