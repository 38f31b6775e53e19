"""Operators that learn, on small texts made up for these tests with known answers."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from matchframe.llm import decontamination, language_id, mixing, quality, toxicity

ENGLISH = "the of and to with that this from were which have their there would about".split()
GERMAN = "der die und nicht ein sich auch werden haben einer nach wird sein über zwischen".split()


def _text(rng, names, size=30):
    return " ".join(rng.choices(names, k=size))


def test_languages_of_texts_and_spans(spark):
    rng = random.Random(1)
    learn = spark.createDataFrame([(_text(rng, names), lang) for _ in range(40) for names, lang in
                                   ((ENGLISH, "en"), (GERMAN, "de"))], "text string, lang string")
    texts = [_text(rng, ENGLISH), _text(rng, GERMAN), _text(rng, ENGLISH) + " " + _text(
        rng, GERMAN, 60), None, "", "12 + 3", "the", "мир"]
    rows = spark.createDataFrame([(n, t, "?") for n, t in enumerate(texts)],
                                 "doc_id long, text string, score string")
    model = language_id.fit_languages(learn)
    found = sorted(language_id.identify_languages(rows, model).collect(), key=lambda r: r.doc_id)
    assert [r.lang_pred for r in found][:7] == ["en", "de", "de", "und", "und", "und", "en"]
    assert found[7].lang_pred in {"en", "de"} and all(0 <= r.score <= 1 for r in found)
    assert [tuple(span) for span in found[2].spans] == [("en", 0, 30), ("de", 30, 60)]
    nothing = language_id.fit_languages(learn.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(rows, nothing).collect()} == {"und"}


def test_best_path_equals_trying_all():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(6, 2))
    labels = language_id.best_path(scores, np.array([0]), np.array([6]), 0.7)
    value = lambda path: (sum(scores[n, label] for n, label in enumerate(path))
                          - 0.7 * sum(a != b for a, b in zip(path, path[1:])))
    paths = [[n >> bit & 1 for bit in range(6)] for n in range(64)]
    assert value(list(labels)) == pytest.approx(max(map(value, paths)))


def test_toxicity_is_told_by_the_nearest_examples(spark):
    rng = random.Random(3)
    bad = ["blorf", "snarg"]  # stand for insults
    made = [(n, _text(rng, ENGLISH) + (f" {rng.choice(bad)}" if n % 4 == 0 else ""),
             int(n % 4 == 0)) for n in range(400)]
    examples = spark.createDataFrame(made, "key long, text string, label int")
    texts = ["you blorfs", _text(rng, ENGLISH, 3000) + " snarg", _text(rng, ENGLISH), None, ""]
    rows = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "doc_id long, text string")
    found = sorted(toxicity.score_toxicity(rows, examples).collect(), key=lambda r: r.doc_id)
    assert [r.score >= 0.3 for r in found] == [True, True, False, False, False]
    assert all(e.label == 1 for e in found[1].evidence) and len(found[1].evidence) == 3
    unknown = toxicity.score_toxicity(rows, examples.limit(0)).collect()
    assert {r.score for r in unknown} == {0.5}


def test_copies_and_many_terms_leave_no_toxic_term_out(spark):
    rng = random.Random(7)
    plain = ["".join(letters) for letters in itertools.product("bdfgk", "aeiou", "lmnrst", "aeiou",
                                                               "vwz")]
    made = [(_text(rng, ENGLISH), 0) for _ in range(300)]
    insults = [(_text(rng, ENGLISH) + " snarg", 1) for _ in range(12)]  # stands for an insult
    copied = [(" ".join(plain), 1)] * 40
    varied = [(f"{' '.join(plain)} {_text(rng, ENGLISH)}", 1) for _ in range(40)]
    rows = spark.createDataFrame([(0, "you snarg"), (1, " ".join(plain[:9]))],
                                 "doc_id long, text string")
    for others, harmless in ((copied, True), (varied, False)):
        examples = spark.createDataFrame(
            [(n, *row) for n, row in enumerate(made + insults + others)],
            "key long, text string, label int")
        found = sorted(toxicity.score_toxicity(rows, examples).collect(), key=lambda r: r.doc_id)
        assert found[0].score >= 0.3 and found[0].evidence[0].label == 1
        assert (not found[1].evidence) == harmless


def test_terms_of_mostly_clean_examples_are_searched_too(spark):
    rng = random.Random(8)
    made = [(n, _text(rng, ENGLISH) + (" murk" if n % 20 == 0 or n % 5 == 1 else ""),
             int(n % 20 == 0)) for n in range(800)]
    examples = spark.createDataFrame(made, "key long, text string, label int")
    rows = spark.createDataFrame([(0, "some murk")], "doc_id long, text string")
    found = toxicity.score_toxicity(rows, examples).first()
    assert len(found.evidence) == 3 and 0 < found.score < 0.5


def test_block_order_gives_the_exact_nearest():
    rng = np.random.default_rng(4)
    dense = rng.random((300, 8)) * (rng.random((300, 8)) < 0.4)
    dense = dense[dense.any(1)]
    dense /= np.sqrt((dense ** 2).sum(1, keepdims=True))
    blocks = len(dense) // toxicity.BLOCK + 1
    terms, examples = np.nonzero(dense.T)
    place = terms * blocks + examples // toxicity.BLOCK
    bounds = np.searchsorted(place, np.arange(8 * blocks + 1))
    highest = np.zeros(8 * blocks)
    np.maximum.at(highest, place, dense[examples, terms])
    index = toxicity.Index(None, None, np.column_stack([bounds[:-1].reshape(8, blocks),
                                                        bounds[blocks::blocks]]),
                           examples, dense[examples, terms], highest.reshape(8, blocks),
                           np.zeros(len(dense)), np.arange(len(dense)), 0.0)
    query = np.array([0.6, 0.8])
    best, cosines = toxicity.nearest(index, np.array([1, 5]), query, 10)
    exact = dense[:, [1, 5]] @ query
    order = np.lexsort((np.arange(len(exact)), -exact.round(12)))[:10]
    assert best.tolist() == order.tolist() and cosines == pytest.approx(exact[order])


def test_quality_views_teach_each_other(spark):
    rng = random.Random(5)
    made = [(n, _text(rng, ENGLISH) if n % 3 else _text(rng, ["@@##", "!!$$", "%%"]), "s", "en", 9)
            for n in range(300)] + [(900, None, None, None, 9), (901, "", "s", "en", 9)]
    rows = spark.createDataFrame(
        made, "doc_id long, text string, source string, lang string, label int")
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(60)], "doc_id long, label int")
    found = quality.score_quality(rows, quality.fit_quality(rows, labels)).collect()
    assert len(found) == 302 and all(0 <= r.score <= 1 for r in found)
    assert all((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in found if 60 <= r.doc_id < 300)
    plain = quality.fit_quality(rows, labels.limit(0))
    assert quality.score_quality(rows.limit(0), plain).isEmpty()


def test_sure_texts_are_drawn_from_all_documents(spark):
    """Every text that a view is sure of can be drawn, copies of a text only once."""
    made = [(n, n, 5.0 if n % 2 else -5.0, 1.0) for n in range(500, 4500)]
    made += [(n, 7, 9.0, -4.0) for n in range(500)]
    judged = spark.createDataFrame(made, "doc_id long, words long, content double, surroundings double")
    every = quality._draw_sure(judged, 0, 3.0, 1 << 20).toPandas()
    assert every.groupby(["teacher", "label"]).size().to_dict() == {
        (0, 0): 2000, (0, 1): 2001, (1, 0): 1}
    assert set(every.doc_id[every.words == 7]) == {0}
    some = quality._draw_sure(judged, 1, 3.0, 200).toPandas()
    counts = some.groupby(["teacher", "label"]).size()
    assert 140 < counts[0, 0] < 260 and 140 < counts[0, 1] < 260 and counts[1, 0] == 1
    assert not set(some.words) <= set(quality._draw_sure(judged, 2, 3.0, 200).toPandas().words)


def test_repeated_rows_teach_quality_once(spark):
    rng = random.Random(6)
    made = [(n, _text(rng, ENGLISH) if n % 3 else _text(rng, ["@@##", "!!$$", "%%"]), "s", "en")
            for n in range(150)]
    columns = "doc_id long, text string, source string, lang string"
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(60)], "doc_id long, label int")
    rows, doubled = (spark.createDataFrame(made * times, columns) for times in (1, 2))
    once, twice = (quality.fit_quality(each, labels, rounds=1) for each in (rows, doubled))
    assert all(np.allclose(a, b, atol=1e-4) for a, b in zip(once, twice))


def test_raked_cells_meet_their_targets(spark):
    cells = spark.createDataFrame([(s, l, 10 + 7 * n) for n, (s, l) in enumerate(
        (s, l) for s in "abc" for l in "xy")], "source string, lang string, tokens long")
    targets = {"source": {"a": 1.0, "b": 1.0, "c": 2.0}, "lang": 0.5}
    fitted = mixing.rake(cells, targets).toPandas()
    shares = fitted.groupby("source")["raked"].sum() / fitted["raked"].sum()
    assert shares.tolist() == pytest.approx([0.25, 0.25, 0.5], abs=0.002)
    own = np.sqrt(fitted.groupby("lang")["tokens"].sum())
    shares = fitted.groupby("lang")["raked"].sum() / fitted["raked"].sum()
    assert shares.tolist() == pytest.approx((own / own.sum()).tolist(), abs=0.002)


def test_mixture_samples_by_probability(spark):
    made = [(n, "one two three four", "big" if n % 10 else "small", None, "mine")
            for n in range(4000)] + [(9000, None, None, "en", ""), (9001, "", "big", "en", "")]
    rows = spark.createDataFrame(
        made, "doc_id long, text string, source string, lang string, topic string")
    found = mixing.mix_corpus(rows, {"source": 0.0, "lang": 1.0, "topic": 1.0}).toPandas()
    counts = found["source"].value_counts()
    assert counts["small"] == 400 and 330 < counts["big"] < 470
    assert set(found["topic"]) == {"general"} and found["n_tokens"].eq(4).all()
    assert mixing.mix_corpus(rows.limit(0)).isEmpty()


def test_tiny_groups_do_not_shrink_the_mixture(spark, tmp_path):
    made = [(n, "one two three four", "big" if n % 4 else "small", "en" if n % 3 else "de")
            for n in range(6000)] + [(9000, "one two", None, "en"), (9001, "one", "small", "xx")]
    spark.createDataFrame(made, "doc_id long, text string, source string, lang string"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    found = mixing.document_mixture(spark, str(tmp_path)).toPandas()
    assert found["n_tokens"].sum() == pytest.approx(mixing.KEPT * 24_003, rel=0.05)
    assert {9000, 9001} <= set(found["doc_id"]) and found["probability"].max() <= 1
    counts = found["source"].value_counts()
    assert counts["small"] / counts["big"] == pytest.approx((1 / 3) ** 0.7, rel=0.1)


def test_leaked_and_reworded_items_are_found(spark):
    rng = random.Random(6)
    names = [f"{a}{b}{c}" for a in "bdfgk" for b in ("an", "er", "il", "os") for c in "mnrst"]
    items = [_text(rng, names, 24) for _ in range(20)] + ["too short", None]
    clean = [_text(rng, names, 400) for _ in range(60)]
    reworded = items[3].split()
    reworded[4:6], reworded[12] = ["quite", "new"], "other"
    texts = clean + [f"{clean[0]} {items[2]}, {clean[1]}", f"{clean[2]} {' '.join(reworded)} end",
                     items[5].upper(), None, ""]
    rows = spark.createDataFrame([(n, t, 1.0) for n, t in enumerate(texts)],
                                 "doc_id long, text string, cosine double")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(rows, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(60, 2), (61, 3), (62, 5)}
    assert decontamination.find_leaks(rows, benchmark.limit(0)).isEmpty()


def test_short_items_are_found_at_every_place(spark):
    rng = random.Random(9)
    names = [f"{a}{b}{c}" for a in "bdfgk" for b in ("an", "er", "il", "os") for c in "mnrst"]
    items = [_text(rng, names, 9) for _ in range(150)]
    texts = [f"{_text(rng, names, 40 + n % 16)} {item} {_text(rng, names, 60)}"
             for n, item in enumerate(items)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(rows, benchmark).collect()
    assert {(n, n) for n in range(150)} <= {(r.doc_id, r.item_id) for r in found}


def test_very_short_items_count_only_unchanged(spark):
    rng = random.Random(11)
    names = [f"{a}{b}{c}" for a in "bdfgk" for b in ("an", "er", "il", "os") for c in "mnrst"]
    items = [" ".join(rng.sample(names, size)) for size in (3, 4, 5, 6, 7)] + ["one two", None]
    changed = [" ".join([*item.split()[:-1], "else"]) for item in items[:5]]
    texts = [f"{_text(rng, names, 9)} {item} {_text(rng, names, 9)}" for item in (*items[:5], *changed)]
    rows = spark.createDataFrame([*enumerate([*texts, *items[:5]]), (99, "one two")],
                                 "doc_id long, text string")
    for more in ([], [_text(rng, names, 30)]):  # alone, and beside an item that is searched by meaning
        benchmark = spark.createDataFrame(list(enumerate([*items, *more])), "item_id long, text string")
        found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(rows, benchmark).collect()}
        assert found == {(n, n) for n in range(5)} | {(n + 10, n) for n in range(5)}


def test_repeated_examples_change_no_score(spark):
    rng = random.Random(12)
    made = [(n, _text(rng, ENGLISH) + (" blorf" if n % 4 == 0 else ""), int(n % 4 == 0)) for n in range(200)]
    rows = spark.createDataFrame([(n, text) for n, text, _ in made[:40]], "doc_id long, text string")
    once, twice = (toxicity.score_toxicity(rows, spark.createDataFrame(
        examples, "key long, text string, label int")).select("doc_id", "score").collect()
        for examples in (made, made + made))
    assert dict(map(tuple, once)) == pytest.approx(dict(map(tuple, twice)))


def test_scripts_are_told_by_code_points():
    words = {"a": "latin", "é": "latin", "ế": "latin", "ß": "latin", "α": "greek", "ἀ": "greek", "я": "cyrillic",
             "ש": "hebrew", "ع": "arabic", "ह": "indic", "ไ": "thai", "ខ": "khmer", "ა": "georgian", "の": "kana",
             "語": "han", "한": "hangul", "𐍈": "other"}
    text = " ".join(words).encode()
    found = language_id._letters(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]))
    assert [language_id.SCRIPTS[n] for n in found.scripts] == list(words.values())
