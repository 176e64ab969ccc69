"""The corpus pipeline over a small folder of tables."""

import random

import corpus_pipeline
from tests.llm.conftest import ODD


def test_each_stage_does_its_part(spark, tmp_path):
    rng = random.Random(4)
    prose = lambda n: " ".join(f"word{rng.randrange(5000)}" for _ in range(n))
    good = [prose(200) for _ in range(30)]
    passage, item = "\n".join(prose(20) for _ in range(4)), prose(30)
    texts = [*good, good[0], f"{prose(150)}\n{passage}", f"{prose(150)}\n{passage}", f"{prose(100)} {item} {prose(100)}", "spam " * 200, *ODD]
    rows = [(i, t, "en", "s", len(t or ""), i, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, cuts long, row long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: r.decoded.replace("</w>", "") for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # The leaked item, the repetition and texts without prose are gone. Nothing is left of the copy's text.
    assert sorted(got) == [*range(33)]
    assert got[30] == ""
    assert [got[i].replace(" ", "") for i in range(30)] == [t.replace(" ", "") for t in good]
    held = lambda i: passage.split("\n")[0].replace(" ", "") in got[i].replace(" ", "")
    assert held(31) and not held(32)


def test_no_documents(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
