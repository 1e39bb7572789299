import itertools

import numpy as np
import pytest

from cases import documents, small_documents
from paylake.llm import language

SAMPLES = {
    "en": "the quick brown fox jumps over the lazy dog and then it runs through the whole forest with the others",
    "de": "der schnelle braune fuchs springt über den faulen hund und dann läuft er durch den ganzen wald mit den anderen",
    "ru": "быстрая коричневая лиса прыгает через ленивую собаку и потом бежит через весь лес вместе с другими",
}


@pytest.fixture(scope="module")
def model(spark):
    return language.fit(spark.createDataFrame([(i, t, k) for i, (k, t) in enumerate(SAMPLES.items())], "doc_id int, text string, lang string"))


def test_held_out_accuracy(spark, sf_small):
    docs = small_documents(spark, sf_small)
    found = language.identify_languages(docs, docs.filter("doc_id % 5 <> 0")).filter("doc_id % 5 = 0")
    rows = found.join(docs, "doc_id").select("lang", "lang_pred", "score").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixed_text_is_split_where_the_language_changes(model):
    (lang, score, spans), = language.Labeller(model, 6.0).label([f"{SAMPLES['en']}. {SAMPLES['de']}! {SAMPLES['ru']}"])
    assert [s["lang"] for s in spans] == ["en", "de", "ru"]
    assert spans[0]["start"] == 0 and [s["end"] for s in spans[:-1]] == [s["start"] for s in spans[1:]]
    assert abs(spans[1]["start"] - len(SAMPLES["en"]) - 2) < 12 and 0.3 < score < 0.5


def test_viterbi_finds_the_best_of_all_paths():
    rng = np.random.default_rng(1)
    lengths = np.array([4, 0, 6, 1, 6])
    scores = rng.normal(size=(lengths.sum(), 3)) * 3
    labels = language.best_path(scores, lengths, 2.5)

    def total(path, own):
        return sum(own[i, x] for i, x in enumerate(path)) - 2.5 * sum(a != b for a, b in zip(path, path[1:]))

    start = 0
    for n in lengths:
        own, path = scores[start : start + n], labels[start : start + n]
        assert total(path, own) == pytest.approx(max(total(p, own) for p in itertools.product(range(3), repeat=int(n))))
        start += n


def test_undetermined_texts(model):
    found = language.Labeller(model, 6.0).label([None, "", "123 !?", "собаку", "漢字"])
    assert [f[0] for f in found[:4]] == ["und", "und", "und", "ru"] and found[4][0] in SAMPLES and found[4][1] < 0.5


def test_numerals_are_no_letters(model):
    assert {lang for lang, *_ in language.Labeller(model, 6.0).label(["½", "① ②", "m²"[1:], "Ⅷ", "٣"])} == {"und"}
    assert language.Labeller(model, 6.0).label(["2½ hours with the others"])[0][0] == "en"


def test_documents_without_a_language_get_one(spark):
    rows = [(i, text, lang) for i, (lang, text) in enumerate(SAMPLES.items())] + [(9, SAMPLES["de"], None), (10, "½", "en")]
    found = language.label_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    assert {r.doc_id: r.lang for r in found.collect()} == {0: "en", 1: "de", 2: "ru", 9: "de"}


def test_nothing_learned_rejects_only_texts_without_letters(spark):
    docs = documents(spark).selectExpr("doc_id", "text", "cast(null as string) lang", "count")
    kept = language.label_languages(docs)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and {0, 1, 2, 3, 19, 20}.isdisjoint(ids) and {4, 12, 14, None} <= ids
    assert language.identify_languages(documents(spark, []), documents(spark, [])).count() == 0


def test_texts_are_labelled_once(spark):
    docs = spark.createDataFrame([(1, "the cat sat", "en"), (2, "und die Katze", "de")], "doc_id long, text string, lang string")
    for found in (language.label_languages(docs), language.identify_languages(docs, docs)):
        assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
