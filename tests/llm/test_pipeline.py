"""All stages of the corpus pipeline on a small table with odd rows."""

import corpus_pipeline
from promolens.session import run_dir
from tests.llm.corpus import documents, frame


def test_pipeline_runs_all_stages_on_odd_rows(spark):
    folder = run_dir(spark, "test_pipeline")
    rows = documents()
    frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
    leaked = " ".join(rows[10][1].split(" ")[:12])     # an item that one document and its near copies hold
    spark.createDataFrame([("a", leaked), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == frame(spark).columns, name
    written = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in written.collect()}
    texts = {r[0]: r[1] for r in rows}
    assert kept <= set(texts) and kept
    assert not [k for k in kept if leaked in (texts[k] or "") or not (texts[k] or "").strip()]
