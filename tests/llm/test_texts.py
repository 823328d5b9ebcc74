"""Packing, piece encoding, toxicity, quality and surrogates on small texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from blotter.llm.packing import pack_documents, piece_lengths
from blotter.llm.piece_encoding import Pieces, decode_pieces, encode_pieces
from blotter.llm.quality import score_quality
from blotter.llm.surrogates import replace_personal_data
from blotter.llm.toxicity import marginals, score_toxicity

ODD_TEXTS = [None, "", " ", "a  b \n c", "é漢字🙂", "<|endoftext|> x", "word " * 3000, "x" * 5000]



def test_packed_pieces_give_back_every_token(documents, ranks):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(documents(*ODD_TEXTS), ranks).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(ODD_TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.length for r in own] == piece_lengths(len(ids))
        assert all(r.length & (r.length - 1) == 0 and r.length <= 2048 and r.doc_tokens == len(ids) for r in own)


def test_packing_takes_a_million_spaces(documents, ranks):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "a" + " " * 1_000_000 + "b"
    rows = sorted(pack_documents(documents(text), ranks).collect(), key=lambda r: r.start)
    assert np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


@pytest.mark.parametrize(("chunk", "group"), [(17, 3), (100, 256), (32768, 256)])
def test_pieces_decode_to_the_text_and_do_not_depend_on_chunks(documents, piece_model, chunk, group):
    texts = [x if x is None else x[:700] for x in ODD_TEXTS]
    rows = decode_pieces(encode_pieces(documents(*texts), piece_model, chunk, group), piece_model).collect()
    whole = Pieces(piece_model).processor
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.part)
        assert "".join(r.text for r in own) == (text or "")
        ids = [x for r in own for x in r.ids]
        assert sum(map(whole.get_score, ids)) == sum(map(whole.get_score, whole.encode(" " + text if text else "")))


def test_giant_text_is_encoded_like_the_whole(documents, piece_model):
    draw = random.Random(3)
    text = " ".join(draw.choice(["water", "unbelievable", "straße", "x1", "the", "\n", "漢字"]) for _ in range(60_000))
    rows = encode_pieces(documents(text, None, text), piece_model, spell=True).orderBy("doc_id", "part").collect()
    whole = Pieces(piece_model).processor
    best = sum(map(whole.get_score, whole.encode(" " + text)))
    for doc_id in (0, 2):
        own = [r for r in rows if r.doc_id == doc_id]
        assert len(own) > 5 and "".join(r.text for r in own) == text
        assert sum(whole.get_score(x) for r in own for x in r.ids) == pytest.approx(best)
    assert encode_pieces(documents(text).limit(0), piece_model).count() == 0


def test_marginals_match_all_taggings():
    draw = np.random.default_rng(1)
    scores, moves, first = draw.normal(size=7), draw.normal(size=(2, 2)), np.array([1, 0, 0, 1, 0, 0, 0], bool)
    chance, total = np.zeros(7), 0.0
    for tags in np.ndindex(*[2] * 7):
        weight = np.exp(scores @ tags + sum(moves[tags[i - 1], tags[i]] for i in range(1, 7) if not first[i]))
        chance, total = chance + weight * np.array(tags), total + weight
    np.testing.assert_allclose(marginals(scores, moves, first)[0], chance / total)


def _labelled(spark, bad: str, seed: int):
    """Made-up texts; every third holds the word ``bad`` and is labelled 1."""
    draw = random.Random(seed)
    rows = []
    for i in range(240):
        words = [f"w{draw.randrange(300)}" for _ in range(40)]
        if i % 3 == 0:
            words[draw.randrange(40)] = bad
        rows.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(180)] + [(5000, 1), (181, None)], "doc_id long, toxic int")
    return spark.createDataFrame([*rows, (900, None), (901, ""), (902, "  ")], "doc_id long, text string"), labels


def test_toxic_words_are_found_in_unseen_texts(spark):
    docs, labels = _labelled(spark, "rotter", 2)
    found = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    for i in range(180, 240):
        assert (found[i].score >= 0.5) == (i % 3 == 0)
        assert [texts[i][s.start : s.stop] for s in found[i].spans] == ["rotter"] * (i % 3 == 0)
    assert all(found[i].score < 0.5 and not found[i].spans for i in (900, 901, 902))
    assert all(r.score == pytest.approx(0, abs=1e-9) for r in score_toxicity(docs, labels.limit(0)).collect())


def test_quality_of_unseen_texts(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choice(["tree", "house", "river", "cloud", "stone"]) + str(draw.randrange(9)) for _ in range(30)), "site") for i in range(120)]
    rows = [(i, text if i % 2 else text.upper().replace(" ", "!! "), place) for i, text, place in rows] + [(500, None, None), (501, "", "site")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in score_quality(docs, labels, ["source"]).collect()}
    assert all((found[i] >= 0.5) == bool(i % 2) for i in range(80, 120))
    assert len(found) == 122 and all(0 <= x <= 1 for x in found.values())


def test_quality_takes_odd_rows_and_clashing_columns(spark):
    # Made-up texts: shouting ones are labelled bad. A very long one and repeated rows are among the unlabelled.
    calm, loud = "a quiet river runs past old stone houses", "BUY NOW!! CHEAP!! 99% OFF!!"
    rows = [(i, calm if i % 2 else loud, "x", i, i) for i in range(60)]
    rows += [(100, f"{calm} " * 20_000, "x", None, 1), (101, loud, None, 1, None), (101, loud, None, 1, None), (None, None, None, None, None), (102, "", "x", 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, of long, least long")
    labels = spark.createDataFrame([*((i, i % 2) for i in range(40)), (41, 0), (41, 1), (43, None), (44, 7), (None, 1)], "doc_id long, quality int")
    found = score_quality(docs, labels, ["label", "of"]).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in found if r.doc_id is not None and r.doc_id < 60)
    assert len({r.score for r in found if r.doc_id == 101}) == 1
    assert {r.score for r in score_quality(docs, labels.limit(0), ["label"]).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels, []).count() == 0


def test_each_quality_view_learns_from_texts_that_the_other_labels(spark):
    # Made-up pages: only pages of the sites a and b are labelled; c and d are known by their style alone.
    # It takes about a thousand labels until a view is certain enough to teach.
    style = {"a": "a quiet river runs past old houses", "b": "BUY NOW!! 99% OFF!!"}
    style |= {"c": style["a"], "d": style["b"]}
    rows = [(i, style["abcd"[i % 4]], "abcd"[i % 4]) for i in range(4000)] + [(9000, None, "c"), (9001, None, "d")]
    labels = spark.createDataFrame([(i, 1 - i % 4) for i in range(4000) if i % 4 < 2], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in score_quality(spark.createDataFrame(rows, "doc_id long, text string, site string"), labels, ["site"]).collect()}
    assert found[9000] > 0.5 > found[9001]


def test_surrogates_keep_type_identity_and_the_rest_of_the_text(documents):
    # Made-up persons, addresses and secrets.
    texts = ["Mrs Ada Bell, ada@bell.example, 10.0.0.1", "Mr Bob Hill wrote to ada@bell.example: password=hunter2x", "Г-жа Иванова +1 (555) 010-9999", None, "", "plain words, 12 of them"]
    rows = replace_personal_data(documents(*texts), "key").orderBy("doc_id").collect()
    first, second = rows[0].text.split(", "), rows[1].text.split(" wrote to ")
    assert first[0].startswith("Mrs ") and first[0] != "Mrs Ada Bell"
    assert first[1] == second[1].split(":")[0] != "ada@bell.example"
    assert "hunter2x" not in rows[1].text and "password=" in rows[1].text
    assert rows[2].text.startswith("Г-жа ") and "Иванова" not in rows[2].text and "010-9999" not in rows[2].text
    assert [r.text for r in rows[3:]] == texts[3:]
    assert [r.replaced for r in rows] == [3, 3, 2, 0, 0, 0]


def test_surrogates_of_many_short_entities_stay_distinct(documents):
    texts = [f"a{i}@x.example" for i in range(10)] + [f"b{i}@x.example" for i in range(10)] + [f"password={i:02d}" for i in range(40)]
    found = [r.text for r in replace_personal_data(documents(*texts), "key").collect()]
    assert len(set(found)) == len(texts) and not set(found) & set(texts)


def test_all_mentions_of_a_titled_name_get_the_same_surrogates(documents):
    # Made-up persons.
    texts = ["Mr Daniel Baker called. Daniel Baker left; Mr Baker wrote. Baker's dog", "Frau Dr. Eva Maria Kern and Prof. J. Weber: Weber, Eva", "Daniel met a baker. a@b.example"]
    texts += [f"Dr {x}{y}o Baker" for x in "BCDFGHKLMN" for y in "aeiou"]
    rows = replace_personal_data(documents(*texts), "key").orderBy("doc_id").collect()
    first, last = rows[0].text.split()[1:3]
    assert rows[0].text == f"Mr {first} {last} called. {first} {last} left; Mr {last} wrote. {last}'s dog"
    assert not {first, last} & {"Daniel", "Baker"} and rows[0].replaced == 4
    words = rows[1].text.split()
    assert words[:2] == ["Frau", "Dr."] and words[5:8] == ["and", "Prof.", "J."]
    assert words[8] == words[9].replace(",", ":") and words[10] == words[2]
    assert not {"Eva", "Maria", "Kern", "Weber"} & set(words)
    assert rows[2].text.startswith("Daniel met a baker. ")
    assert all(r.text.split()[2] == last for r in rows[3:]) and len({r.text for r in rows[3:]}) == 50


def test_masked_short_and_non_latin_secrets_end_with_distinct_surrogates(documents):
    # Made-up secrets: all passwords of one digit are in use, so their surrogates have to be longer.
    secrets = ["пароль", "Ünï", "٣٤", *map(str, range(10))]
    rows = replace_personal_data(documents("password=***", *(f"password={x}" for x in secrets)), "key").orderBy("doc_id").collect()
    assert (rows[0].text, rows[0].replaced) == ("password=***", 0)
    found = [r.text.removeprefix("password=") for r in rows[1:]]
    assert len(set(found)) == len(found) and not set(found) & set(secrets)
    assert set(found[0]) <= set("абвгдежзийклмнопрстуфхцчшщъыьэюя") and not any("٣" in x for x in found)
    assert replace_personal_data(documents("password=1").limit(0), "key").count() == 0
