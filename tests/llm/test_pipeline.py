"""The corpus pipeline as a whole and by stage, on small tables with odd rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, overlap string, pieces string, node string"


def sentence(rng, n=40):
    return " ".join("".join(rng.choices("abcdefghijklmno", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up texts; the toxic ones all hold the made-up insult "zorgle"."""
    rng = random.Random(9)
    secret = sentence(rng, 12)
    spark.createDataFrame([(1, secret), (2, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [sentence(rng) for _ in range(60)] + [f"you zorgle {sentence(rng, 6)} zorgle" for _ in range(30)]
    copied = sentence(rng, 300)
    rows = [*enumerate(texts), (100, copied), (101, copied + " end"), (102, f"{sentence(rng)} {secret}"), (103, None), (104, ""),
            (None, sentence(rng)), (None, sentence(rng)), (105, sentence(rng)), (105, sentence(rng)), (106, texts[0] + "\n" + sentence(rng))]
    labels = [(i, 1, int(i >= 60)) for i in range(90)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), "o", "p", "n") for i, t in rows], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_every_stage_works_on_what_is_left(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = {i for i in range(60)} | {100, 101, 102, 105, None, 106}  # 101 is empty by then, like 103 and 104
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), SCHEMA)
        ids = [r.doc_id for r in docs.collect()]
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
        assert not {60, 75, 89} & set(ids) and {r.overlap for r in docs.collect()} == {"o"}, name
        if name == "line dedup":
            left = {r.doc_id: r.text for r in docs.collect()}
            assert left[101] == "" and "\n" not in left[106] and left[103] is None
        if name == "near copies":
            assert set(ids) == clean and ids.count(None) == 2 and ids.count(105) == 2
    assert set(ids) == clean - {102}


def test_pipeline_on_whole_and_empty_tables(spark, folder, tmp_path):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert len(rows) == 60 + 7 and all(r.n_pieces == len(r.pieces or []) for r in rows)
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []
