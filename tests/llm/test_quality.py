"""The quality classifier on held-out texts, and the whole corpus pipeline, on texts made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import quality, toxicity

WORDS = "river stone garden morning letter window teacher market quiet yellow bridge winter the of and a to in was with for".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, stats int, row string, label int"


def _prose(rng, sentences=12):
    return " ".join(" ".join(rng.choice(WORDS) for _ in range(rng.randint(6, 14))).capitalize() + "." for _ in range(sentences))


def _junk(rng):
    return "\n".join(rng.choice(["BUY NOW $$$ ###", "click click click", "!!! 100% %%% ***"]) for _ in range(rng.randint(5, 40)))


@pytest.fixture()
def folder(spark, workdir):
    rng = random.Random(4)
    texts = [(_prose if i % 2 else _junk)(rng) for i in range(300)]
    rows = [(i, text, "en", "ab"[i % 3 == 0], len(text), 1, "r", 5) for i, text in enumerate(texts)]
    long_text = _prose(rng, 100)
    rows += [(300 + i, text, None, None, None, 1, None, None) for i, text in enumerate([None, "", long_text, long_text.upper(), long_text + " more", "x" * 100_000])]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    return workdir


def test_quality_is_told_on_held_out_texts(spark, folder):
    scored = quality.scored_quality(spark, folder).collect()
    assert sorted(r.doc_id for r in scored) == list(range(306)) and all(0 <= r.score <= 1 for r in scored)
    held_out = [r for r in scored if r.held_out and r.doc_id < 300]
    assert len(held_out) > 40 and sum(r.predicted == r.doc_id % 2 for r in held_out) >= 0.95 * len(held_out)


def test_empty_tables_give_empty_scores(spark, folder, workdir):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{workdir}/none/{name}.parquet")
    assert quality.scored_quality(spark, f"{workdir}/none").isEmpty() and toxicity.scored_toxicity(spark, f"{workdir}/none").isEmpty()


def test_pipeline_keeps_one_good_text_of_each_group(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        columns, docs = docs.columns, stage(spark, docs, folder)
        assert docs.columns == columns, name
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    prose = set(range(1, 300, 2))
    assert len(kept & prose) >= 0.95 * len(prose) and len(kept - prose - set(range(300, 306))) <= 5
    assert len(kept & {302, 303, 304}) == 1
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.where(~F.col("lossless") | (F.size("token_ids") != F.col("n_tokens"))).isEmpty()
    assert {r.doc_id for r in tokens.select("doc_id").distinct().collect()} <= kept
