"""Stages of the corpus pipeline on odd rows, with columns named like those of the operators."""

from collections import Counter

import pytest

import corpus_pipeline as pipeline
from tests.llm.rows import WORDS, no_documents, odd_documents

CLASHES = ("score", "size", "source_size", "target", "copies", "copy", "lang_pred", "passages",
           "fit", "rest")
STAGES = [stage for _, stage in pipeline.STAGES[:-1]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('corpus')}"
    spark.createDataFrame([(k, 0, int(k == 2)) for k in range(1, 9)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def with_clashes(docs):
    return docs.drop("score").selectExpr("*", *[f"concat('{x}', doc_id) AS {x}" for x in CLASHES])


@pytest.mark.parametrize("stage", STAGES, ids=lambda x: x.__name__)
def test_stages_keep_all_columns_and_agree_when_repeated(spark, folder, stage):
    docs = with_clashes(odd_documents(spark))
    found = stage(spark, docs, folder)
    assert found.schema.names == docs.schema.names
    rows = Counter(found.collect())
    assert rows and not rows.keys() - set(docs.collect())
    assert Counter(stage(spark, docs.repartition(3), folder).collect()) == rows
    assert stage(spark, with_clashes(no_documents(spark)), folder).count() == 0


def test_unknown_languages_go(spark, folder):
    # Made up: texts in the letters of one language, one in other letters, one without any.
    rows = [(k, " ".join(WORDS[k:k + 60]), "en") for k in range(20)]
    docs = spark.createDataFrame([*rows, (30, "щук ъыж эюя йцу " * 20, None), (31, "12 34", None)],
                                 "doc_id long, text string, lang string")
    kept = pipeline.known_language(spark, docs, folder)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20))


def test_one_row_stays_of_copies_and_of_repeated_ids(spark, folder):
    kept = pipeline.without_near_copies(spark, odd_documents(spark), folder).collect()
    assert Counter(r.doc_id for r in kept) == Counter([None, 1, 3, 4, 5, 6, 7, 8])


def test_whole_pipeline(spark, folder):
    with_clashes(odd_documents(spark)).write.parquet(f"{folder}/documents.parquet")
    pieces = pipeline.run(spark, folder).collect()
    # Every copy that the mix takes is packed whole.
    long = [r for r in pieces if r.doc_id == 7]
    assert not long or sum(r.length for r in long) % long[0].doc_tokens == 0
    assert {r.doc_id for r in pieces} <= {None, 1, 2, 7, 8, 9}
    assert all(len(r.ids) == 4 * r.length for r in pieces)
