"""Made-up documents on their way through all stages of the pipeline."""

from __future__ import annotations

import random

import corpus_pipeline
from taskmill.llm import quality


def test_pipeline_keeps_one_of_each_clean_text(spark, tmp_path, monkeypatch):
    draw = random.Random(9)
    said = lambda n: " ".join(draw.choice(["sea", "wind", "stone", "river", "cloud", "field", "light", "road"]) + str(draw.randint(0, 99)) for _ in range(n))
    plain, similar, quoted, long = said(60), said(100), said(40), said(3000)
    texts = {1: plain, 2: plain.replace(" ", "  "), 3: similar, 4: similar + " more", 5: "so it is " + quoted, 6: long, 7: "$$ ## !! " * 30, 8: None, 9: ""}
    spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b", quoted)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    # Without labels every score would be 0.5; here the symbols decide.
    monkeypatch.setattr(quality, "fit", lambda *_: (quality.np.array([-1.0] + [0.0] * (len(quality.features("")) - 1)), -0.5))
    kept, columns = {}, None
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        docs = docs.checkpoint()
        kept[name] = sorted({r.doc_id for r in docs.collect()})
    assert kept == {"quality": [1, 2, 3, 4, 5, 6, 8, 9], "exact copies": [2, 3, 4, 5, 6, 8], "near copies": [2, 3, 5, 6, 8],
                    "benchmark passages": [2, 3, 6, 8], "packing": [2, 3, 6, 8]}
    assert columns == ["doc_id", "text", "lang"]
    assert sorted({r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}) == [2, 3, 6, 8]
