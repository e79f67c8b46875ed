"""The stages in order over a made-up corpus: what goes, what stays."""

import random

import corpus_pipeline as pipeline

from tests.llm.corpora import frame, sentence




def test_each_stage_does_its_part(spark, tmp_path):
    rng = random.Random(8)
    item = sentence(rng, 30)
    line = sentence(rng, 12)
    clean = [(i, f"{sentence(rng, 120)}\n{line}", f"s{i % 3}") for i in range(200)]
    junk = [(1000 + i, " ".join([w] * 400), "s0") for i, w in enumerate("far near old".split())]
    copies = [(2000 + i, clean[i][1] + " end", "s1") for i in range(20)]
    dirty = [(3000, sentence(rng, 50) + " " + item, "s2")]
    frame(spark, clean + junk + copies + dirty).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, 1, 0) for i in range(200)] + [(1000 + i, 0, 0) for i in range(3)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    ids = {r[0] for r in clean}
    assert set(kept["quality"]) == ids | {r[0] for r in copies + dirty}
    assert sorted(kept["repeated_lines"]) == sorted(kept["quality"])
    assert set(kept["near_duplicates"]) == ids | {3000}
    assert set(kept["decontamination"]) == ids
    assert set(kept["mix"]) <= ids
    assert pipeline.run(spark, str(tmp_path)).count() == len(kept["mix"])
