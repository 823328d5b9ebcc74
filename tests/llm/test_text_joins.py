"""Similar documents and repeated passages, against brute force on small texts."""

from __future__ import annotations

import random

from blotter.llm.components import connected_components
from blotter.llm.jaccard_join import similar_documents
from blotter.llm.passage_dedup import repeated_passages, without_repeated_passages


def _shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _classes(texts: list[str | None]) -> dict[int, int]:
    sets, root = [_shingles(x) for x in texts], list(range(len(texts)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in range(len(texts))}


def _edited_texts(seed: int) -> list[str | None]:
    draw = random.Random(seed)
    texts: list[str | None] = [None, "", " \n ", "One", "one ", "a b c d", "A b c\td", "a b c d e"]
    for size in (6, 9, 14, 30, 70, 150, 400, 1200):
        base = [f"w{draw.randrange(5000)}" for _ in range(size)]
        for _ in range(9):
            words = list(base)
            for _ in range(draw.randrange(1 + size // 35)):
                words[draw.randrange(size)] = f"v{draw.randrange(5000)}"
            texts.append(" ".join(words[: size - draw.randrange(1 + size // 20)]))
    return texts


def test_similar_documents_match_brute_force(documents):
    texts = _edited_texts(3)
    found = {r.doc_id: r for r in similar_documents(documents(*texts)).collect()}
    assert {i: r.component_id for i, r in found.items()} == _classes(texts)
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(_shingles(x)) for i, x in enumerate(texts)}


def test_similar_documents_of_repeated_rows_and_no_rows(documents):
    docs = documents("a b c d e f", "a b c d e f", "other words are here now")
    twice = docs.union(docs)
    assert sorted((r.doc_id, r.component_id) for r in similar_documents(twice).collect()) == [(0, 0), (1, 0), (2, 2)]
    assert similar_documents(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (None, 3)], "a long, b long")
    assert {r.component for r in connected_components(edges).collect()} == {0}


def test_passages_are_cut_from_all_but_the_first_document(documents):
    draw = random.Random(5)
    passage, near = [f"p{i}" for i in range(60)], [f"p{i}" for i in range(60)]
    near[30] = "changed"
    own = [" ".join(f"w{draw.randrange(9999)}" for _ in range(40)) for _ in range(4)]
    passage, near = " ".join(passage), " ".join(near)
    docs = documents(f"{own[0]}\n{passage}", f"{near}\n{own[1]}\nshort line", None, "", passage, f"short line\n{own[2]}\n{own[2]}", own[3])
    found = {r.doc_id: r for r in without_repeated_passages(docs).collect()}
    assert found[0].text == f"{own[0]}\n{passage}"
    assert found[1].text == f"{own[1]}\nshort line"
    assert (found[2].text, found[3].text, found[4].text) == (None, "", "")
    assert found[5].text == f"short line\n{own[2]}"
    assert found[6].text == own[3]
    assert found[0].component == "x"
    assert repeated_passages(docs.limit(0)).count() == 0


def _words(draw: random.Random, n: int) -> list[str]:
    return [f"w{draw.randrange(10**6)}" for _ in range(n)]


def test_passages_inside_lines_are_cut_to_the_word(documents):
    draw = random.Random(6)
    passage, own = _words(draw, 50), [" ".join(_words(draw, 30)) for _ in range(6)]
    whole, broken = " ".join(passage), " ".join(passage[:25]) + "\n" + " ".join(passage[25:])
    docs = documents(f"{own[0]} {whole} {own[1]}", f"{own[2]} é {whole} {own[3]}", f"{own[4]} {broken}\n{own[5]}")
    found = [r.text for r in without_repeated_passages(docs).orderBy("doc_id").collect()]
    assert found == [f"{own[0]} {whole} {own[1]}", f"{own[2]} é {own[3]}", f"{own[4]}\n{own[5]}"]
    cut = {r.doc_id: (r.start, r.stop) for r in repeated_passages(docs).collect()}
    assert cut[1] == (len(own[2]) + 3, len(own[2]) + 3 + len(whole) + 1)


def _runs_of_twenty(text: str) -> set[tuple]:
    words = text.split()
    return {tuple(words[i : i + 20]) for i in range(len(words) - 19)}


def test_no_run_of_twenty_words_is_left_twice(documents):
    draw = random.Random(8)
    pool, texts = [_words(draw, 90) for _ in range(5)], []
    for _ in range(40):
        start, size = draw.randrange(60), draw.randrange(15, 31)
        texts.append(" ".join([*_words(draw, draw.randrange(40)), *draw.choice(pool)[start : start + size], *_words(draw, draw.randrange(40))]))
    seen: set[tuple] = set()
    for r in without_repeated_passages(documents(*texts)).orderBy("doc_id").collect():
        assert not _runs_of_twenty(r.text) & seen
        seen |= _runs_of_twenty(texts[r.doc_id])


def test_every_edited_copy_of_a_line_is_cut(documents):
    draw = random.Random(9)
    base, texts = _words(draw, 60), []
    for _ in range(300):
        line = list(base)
        for i in draw.sample(range(60), draw.randrange(1, 4)):
            line[i] = _words(draw, 1)[0]
        texts.append(" ".join(line))
    left = {r.doc_id for r in without_repeated_passages(documents(*texts)).where("text != ''").collect()}
    sets = [_shingles(x) for x in texts]
    copies = {i for i, a in enumerate(sets) if any(100 * len(a & b) >= 80 * len(a | b) for b in sets[:i])}
    assert len(copies) > 50 and not left & copies


def test_passages_of_short_lines_are_cut(documents):
    draw = random.Random(10)
    verse = "\n".join(" ".join(_words(draw, 6)) for _ in range(9))
    own = [" ".join(_words(draw, 12)) for _ in range(4)]
    docs = documents(f"{own[0]}\n{verse}\n{own[1]}", f"{own[2]}\n{verse}\n{own[3]}")
    found = [r.text for r in without_repeated_passages(docs).orderBy("doc_id").collect()]
    assert found == [f"{own[0]}\n{verse}\n{own[1]}", f"{own[2]}\n{own[3]}"]


def test_copies_of_whole_texts_are_cut_and_still_count_for_others(documents):
    draw = random.Random(11)
    passage, own = " ".join(_words(draw, 30)), " ".join(_words(draw, 25))
    text, short, rest = f"{own}\n{passage}", " ".join(_words(draw, 19)), " ".join(_words(draw, 15))
    docs = documents(text, f"  {text}\n", short, short, passage, text, f"{own} {rest}")
    rows = without_repeated_passages(docs.union(docs)).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == 14 and [found[i].text.strip() for i in range(7)] == [text, "", short, short, "", "", rest]
    assert [(c.start, c.stop) for c in found[5].cut_passages] == [(0, len(text))]
