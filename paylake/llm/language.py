"""Identify the languages of texts, also within mixed-language texts.

A word's script leaves only the languages written in that script. Each of
them scores the word by its character trigrams, and a Viterbi pass over the
words, which charges ``SWITCH`` for every change of language, labels the text
as spans. The trigram counts are gathered by Spark from labelled rows.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About so many labelled rows of each language are used for fitting, chosen by a hash of their ids.
FIT_ROWS = 1500
#: Cost of a change of language, in nats of word score.
SWITCH = 12.0
#: Share of a language's letters from which a script counts as one of its own.
SCRIPT_SHARE = 0.02
#: Words whose scores a task remembers.
REMEMBERED = 200_000
UNKNOWN = "und"

_OUTSIDE = -50.0  # score of a language that doesn't use the word's script
#: First code points of Unicode ranges and the script that letters there belong to.
_SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "other"), (0x3130, "hangul"), (0x3190, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
    (0xFF21, "latin"), (0xFF66, "kana"), (0xFFA0, "other"), (0x20000, "han"),
]
_STARTS = [start for start, _ in _SCRIPTS]
_WORD = re.compile(r"[^\W\d_]+")
_SPANS = "array<struct<lang:string,start:int,end:int>>"
_SPANS_TYPE = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def script_of(letter: str) -> str:
    return _SCRIPTS[bisect(_STARTS, ord(letter)) - 1][1]


def words_of(text: str) -> list[str]:
    """The words of a text in lower case; none if it has no letter, though the pattern also finds numerals such as ½."""
    words = _WORD.findall(text.lower())
    if any(map(str.isalpha, words)):
        return words
    return [letters for word in words if (letters := "".join(filter(str.isalpha, word)))]


@dataclass
class Model:
    """Trigram scores: row 0 of ``scores`` is for unseen trigrams."""

    langs: list[str]
    rows: dict[str, int]
    scores: np.ndarray
    scripts: dict[str, np.ndarray]  # by script, the score added for each language


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", rows: int = FIT_ROWS) -> Model:
    """Learn from rows with a language; all of them when a language has at most ``rows``.

    What reaches the driver is one count for each trigram and language of the
    chosen rows.
    """
    known = labelled.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], {}, np.zeros((1, 0)), {})
    share = F.create_map(*(F.lit(x) for pair in ((k, min(1.0, rows / n)) for k, n in sizes.items()) for x in pair))
    chosen = known.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    words = chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("word"))
    words = words.groupBy("lang", "word").count().withColumn("word", F.concat(F.lit(" "), "word", F.lit(" ")))
    grams = F.expr("transform(sequence(1, char_length(word) - 2), i -> substring(word, i, 3))")
    counted = words.select("lang", "count", F.explode(grams).alias("gram")).groupBy("lang", "gram").agg(F.sum("count").alias("n")).toArrow()

    langs = sorted(sizes)
    column = {lang: i for i, lang in enumerate(langs)}
    names = counted.column("gram").to_pylist()
    index = {gram: i + 1 for i, gram in enumerate(sorted(set(names)))}
    counts = np.zeros((len(index) + 1, len(langs)))
    np.add.at(counts, ([index[g] for g in names], [column[x] for x in counted.column("lang").to_pylist()]), counted.column("n").to_numpy())
    letters = defaultdict(lambda: np.zeros(len(langs)))
    for gram, i in index.items():
        if gram[1] != " ":
            letters[script_of(gram[1])] += counts[i]
    total = np.maximum(sum(letters.values(), np.zeros(len(langs))), 1)
    scripts = {s: np.where(n / total >= SCRIPT_SHARE, 0.0, _OUTSIDE) for s, n in letters.items()}
    smoothed = counts + 0.5
    return Model(langs, index, np.log(smoothed / smoothed.sum(axis=0)), {s: x for s, x in scripts.items() if (x == 0).any()})


def word_scores(model: Model, words: list[str]) -> np.ndarray:
    """Log-likelihood of each word under each language."""
    padded = [f" {word} " for word in words]
    found = [model.rows.get(word[i : i + 3], 0) for word in padded for i in range(len(word) - 2)]
    starts = np.cumsum([0, *(len(word) for word in words[:-1])])
    none = np.zeros(len(model.langs))
    return np.add.reduceat(model.scores[found], starts) + np.array([model.scripts.get(script_of(word[0]), none) for word in words])


def best_path(scores: np.ndarray, lengths: np.ndarray, switch: float) -> np.ndarray:
    """Viterbi labels for the words of many texts at once, laid end to end."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    total = np.zeros((len(lengths), scores.shape[1]))
    stays, bests = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int16)
    for t, n in enumerate(active.tolist()):
        at, now = starts[:n] + t, total[:n]
        best = now.argmax(axis=1)
        entered = now[np.arange(n), best][:, None] - switch
        bests[at], stays[at] = best, now >= entered
        total[:n] = np.maximum(now, entered) + scores[at]
    labels, label = np.zeros(len(scores), np.int64), total.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        at = starts[: active[t]] + t
        here = label[: active[t]]
        labels[at] = here
        label[: active[t]] = np.where(stays[at, here], here, bests[at])
    return labels


class Labeller:
    """Labels batches of texts, remembering the scores of words it has met."""

    def __init__(self, model: Model, switch: float):
        self.model, self.switch = model, switch
        self.forget()

    def forget(self) -> None:
        self.seen: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.langs)))

    def label(self, texts: list[str | None]) -> list[tuple[str | None, float, list[dict]]]:
        words = [words_of(text) if text else [] for text in texts]
        if not self.model.langs:
            return [(None if w else UNKNOWN, 0.0, []) for w in words]
        if len(self.seen) > REMEMBERED:
            self.forget()
        new = list({word for of in words for word in of if word not in self.seen})
        if new:
            self.seen.update(zip(new, range(len(self.seen), len(self.seen) + len(new))))
            self.scores = np.concatenate([self.scores, word_scores(self.model, new)])
        lengths = np.array([len(of) for of in words])
        scores = self.scores[[self.seen[word] for of in words for word in of]]
        labels = best_path(scores, lengths, self.switch)
        out, start = [], 0
        for text, of, n in zip(texts, words, lengths.tolist()):
            out.append(self._result(text, of, labels[start : start + n], scores[start : start + n]) if n else (UNKNOWN, 0.0, []))
            start += n
        return out

    def _result(self, text: str, words: list[str], labels: np.ndarray, scores: np.ndarray) -> tuple[str, float, list[dict]]:
        """The language with most letters; its share of them, times its likelihood given its own words."""
        letters = np.bincount(labels, [len(word) for word in words], len(self.model.langs))
        best = int(letters.argmax())
        evidence = scores[labels == best].sum(axis=0)
        sure = 1 / np.exp(np.minimum(evidence - evidence[best], 50)).sum()
        changes = (np.flatnonzero(np.diff(labels)) + 1).tolist()
        edges = [0, len(text)]
        if changes:
            places = [m.start() for m in _WORD.finditer(text)]
            edges = [0, *(places[min(i, len(places) - 1)] for i in changes), len(text)]
        names = [self.model.langs[labels[i]] for i in [0, *changes]]
        spans = [{"lang": lang, "start": a, "end": b} for lang, a, b in zip(names, edges, edges[1:])]
        return self.model.langs[best], float(letters[best] / letters.sum() * sure), spans


def detect(text: Column, model, switch: float = SWITCH) -> Column:
    """Struct column ``(lang, score, spans)`` of a text column; ``model`` is a broadcast :class:`Model`.

    ``lang`` is ``und`` for a text that is null or has no letters, and null
    when nothing was learned. Spans cover the text, by code points. Texts are
    labelled once, also where a filter reads the result: Spark repeats
    functions for filters, unless they are said to be nondeterministic.
    """
    made = []

    @F.arrow_udf(f"struct<lang:string,score:double,spans:{_SPANS}>")
    def label(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Labeller(model.value, switch))
        found, part = [], 1000
        for i in range(0, len(texts), part):
            found += made[0].label(texts.slice(i, part).to_pylist())
        langs, scores, spans = zip(*found) if found else ((), (), ())
        columns = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, _SPANS_TYPE)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "spans"])

    return label.asNondeterministic()(text)


def identify_languages(docs: DataFrame, labelled: DataFrame, text: str = "text", key: str = "doc_id", lang: str = "lang") -> DataFrame:
    """Per row of ``docs``: ``key``, ``lang_pred``, ``score`` (0 to 1) and ``spans``.

    Fits on ``labelled`` first. Predictions read nothing but the text, so
    repeated rows repeat their result. An empty table gives no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(labelled, text, lang, key))
    found = docs.select(F.col(key), detect(F.col(text), model).alias("d"))
    return found.select(key, F.col("d.lang").alias("lang_pred"), "d.score", "d.spans")


def label_languages(docs: DataFrame, text: str = "text", key: str = "doc_id", lang: str = "lang") -> DataFrame:
    """``docs`` with the identified language where ``lang`` is null, and without texts that have none.

    Those are null texts and texts without letters. Where no row has a language
    to learn from, ``lang`` stays null.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, text, lang, key))
    found = "_found" + "_".join(docs.columns)  # no column has this name
    labelled = docs.withColumn(found, detect(F.col(text), model)["lang"]).filter(~F.col(found).eqNullSafe(F.lit(UNKNOWN)))
    return labelled.withColumn(lang, F.coalesce(lang, found)).drop(found)
