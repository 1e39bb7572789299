"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

ODD_TEXTS = [
    None, "", " ", "  \n ", "a", "word", "one two three", "Same text here, twice over.", "Same text here, twice over.",
    "same TEXT here, twice over.", "tab\tand\x0bvertical  double   spaces ", "\n\nlines\n\n", "日本語のテキスト と english", "🙂🙂 emoji ▁ marker",
    "x" * 5000, "the cat sat on the mat " * 300, "é" * 40, "nul\x00byte", "İstanbul K", "12345 67890", "...!!!", "a b c",
]


def documents(spark, texts=ODD_TEXTS):
    """Documents with a repeated row, a row without an id, and columns whose names clash with inner ones."""
    rows = [(i, t, "en" if i % 2 else None, "s", i) for i, t in enumerate(texts)]
    rows += [rows[-1]] if rows else []
    rows += [(None, "no id", None, None, None)] if rows else []
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, count int, id string, node int, run int, words string"
    return spark.createDataFrame([(*r, 1, "x", 2, 3, "w") for r in rows], schema)


def small_documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")
