"""The corpus pipeline from end to end, on documents made up for the test."""

import os

import corpus_pipeline
from eventstar.llm import bpe
from tests.llm.test_text_operators import prose


def test_pipeline_filters_deduplicates_mixes_and_encodes(spark, tmp_path):
    shared = prose(77, 70)
    texts = [f"{prose(i, 90)}. {shared if i % 10 == 0 else prose(i + 500, 70)}. {prose(i + 1000, 40)}." for i in range(60)]
    texts += [texts[1], texts[1], "too short", "", None, "again and again " * 40]
    rows = [(i, t, "en", None if i % 7 == 6 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i < 60), 0) for i in range(len(texts))], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = str(tmp_path / name)
        stage(spark, left, str(tmp_path)).write.parquet(path)
        left = spark.read.parquet(path)
        assert left.columns == docs.columns
        ids = {r.doc_id for r in left.select("doc_id").collect()}
        if name == "quality rules":
            assert ids == {*range(62)}
        if name == "near-copies":
            assert len(ids & {1, 60, 61}) == 1 and ids >= {*range(60)} - {1}
        if name == "repeated passages":
            middle = " ".join(shared.split()[5:65])
            assert sum(middle in r.text for r in left.collect()) == 1

    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "n_tokens", "ids"]
    got = {r.doc_id: r.ids for r in out.collect()}
    want = {r.doc_id: r.text for r in left.collect()}
    assert got.keys() == want.keys()
    again = bpe.tokenize(left, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert got == {r.doc_id: r.ids for r in again.select("doc_id", "ids").collect()}
