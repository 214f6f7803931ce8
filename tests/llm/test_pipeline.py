import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trackflow.llm.common import BATCH_BYTES


def test_stages_work_on_what_the_one_before_kept(spark, prose, tmp_path):
    def text(seed, words):
        return prose(seed, words).capitalize() + "."

    # Made-up corpus: clean texts, copies, a near copy and junk.
    rows = [(k, text(k, 80), "en", f"s{k % 3}", 0) for k in range(30)]
    rows += [(100, rows[0][1], "en", "s0", 0), (101, rows[1][1] + " More.", "en", "s1", 0)]
    rows += [(102, "Home | News | Sport | About | " * 20, "en", "s1", 0), (103, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = [r.doc_id for r in docs.collect()]
        if name != "pack":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(kept["quality"]) == [*range(30), 100, 101]
    assert sorted(kept["exact_dedup"]) == [*range(30), 101]
    assert sorted(kept["near_dedup"]) == list(range(30))
    assert len(kept["mix"]) >= 40 and set(kept["pack"]) == set(kept["mix"])


@pytest.mark.parametrize("name", ["quality", "near_dedup", "pack"])
def test_python_workers_get_long_texts_in_small_batches(spark, name):
    session = spark.newSession()  # without the settings that other tests left
    docs = session.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text"))
    dict(corpus_pipeline.STAGES)[name](session, docs.limit(0), "")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [len(batch)], "bytes": [batch.nbytes]})

    found = docs.mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(r.rows for r in found) == 3000
    assert max(r.bytes for r in found) < BATCH_BYTES + 20_000
