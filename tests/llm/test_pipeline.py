"""Every stage of the corpus pipeline on small made-up documents with odd rows and clashing columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, source string, n_chars long, _id string, version string, component_id int, value int"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(3)
    own = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(60)) for _ in range(4)]
    passage = " ".join(f"p{i}" for i in range(55))
    return [own[0], own[0] + " end", f"{own[1]}\n{passage}", f"{own[2]}\n{passage}\n{own[3]}", "write to ann.lee@mail.org now", None, "", " " * 50_000]


@pytest.fixture()
def docs(spark, texts):
    rows = [(i, x, "s", 0, f"id{i}", "v", 1, 2) for i, x in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", "s", 0, None, None, None, None)], COLUMNS)


def _kept(found) -> list:
    return sorted((r.doc_id for r in found.collect()), key=lambda x: (x is None, x))


def test_near_copies_keep_the_first_document(spark, docs):
    found = pipeline.keep_one_of_similar(spark, docs, "")
    assert found.columns == docs.columns and _kept(found) == [0, 2, 3, 4, 4, 5, 6, 7, None]
    assert {r._id for r in found.collect()} >= {"id0", "id7", None}


def test_repeated_passages_are_cut_and_other_columns_stay(spark, docs, texts):
    found = {r.doc_id: r for r in pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert found[2].text == texts[2] and "p20" not in found[3].text and found[3].n_chars == len(found[3].text)
    assert (found[3]._id, found[3].version, found[3].value, found[5].text, found[7].text) == ("id3", "v", 2, None, texts[7])


def test_personal_data_is_replaced_in_place(spark, docs, texts):
    found = pipeline.replace_private(spark, docs, "")
    rows = found.collect()
    mails = {r.text for r in rows if r.doc_id == 4}
    assert found.columns == docs.columns and len(rows) == len(texts) + 2
    assert len(mails) == 1 and "ann.lee" not in mails.pop()
    assert {r.doc_id: r.text for r in rows}[3] == texts[3]


def test_packing_covers_every_row(spark, docs):
    found = pipeline.pack(spark, docs, "")
    assert set(_kept(found)) == {0, 1, 2, 3, 4, 5, 6, 7, None}


def test_toxic_documents_go_and_their_columns_stay(spark, docs, scratch):
    # Made-up labels: a marked word makes a document toxic.
    rows = [(100 + i, f"{'vileword ' * 5 if i % 2 else 'kindword ' * 5} text {i}", "s", 0, "x", "v", 1, 2) for i in range(60)]
    spark.createDataFrame([(100 + i, 1, i % 2) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = pipeline.drop_toxic(spark, docs.union(spark.createDataFrame(rows, COLUMNS)), scratch)
    kept = _kept(found)
    assert found.columns == docs.columns and {x for x in kept if x is not None and x >= 100} == {100 + i for i in range(0, 60, 2)}


def test_stages_take_no_rows(spark, docs):
    for _, stage in pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), "").count() == 0
