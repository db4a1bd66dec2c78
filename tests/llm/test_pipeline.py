"""The stages from raw documents to token ids, on small made-up documents."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_chars long, _copy int, _text string, words int, all int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels under which documents with one invented word are toxic."""
    path = str(tmp_path_factory.mktemp("tables"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def frame(spark, rows):
    """Documents with extra columns whose names the stages might use."""
    return spark.createDataFrame([(i, t, s, len(t or ""), 7, "x", 8, 9) for i, t, s in rows], SCHEMA)


def test_stages_take_empty_tables(spark, folder):
    docs = frame(spark, [])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).count() == 0
