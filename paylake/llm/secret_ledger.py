"""Scan texts for secrets, each distinct text once per version of the rules.

A ledger names every text by its SHA-256 and stores what was found in it. A
scan looks up which texts the ledger lacks for the current rules, searches
only those, adds them, and joins the findings back to every row that holds the
text, in whatever version or place.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN = "struct<start:int,rule:int,end:int,kind:string>"


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret.

    Matches are leftmost and don't overlap. ``value`` names the group that
    must have ``least`` characters. ``hint`` is a text that every match holds;
    it spares other texts the search. Patterns may not look around a match.
    """

    kind: str
    pattern: str
    value: int = 0
    least: int = 1
    hint: str = ""


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20, hint="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}", least=24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", hint="-----BEGIN"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", hint="eyJ"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}", hint="gh"),
)


def rules_version(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _matches(text: Column, number: int, rule: Rule) -> Column:
    """A rule's matches in order, each with the characters since the one before it and its own length."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))

    def measured(match: Column, i: Column) -> Column:
        value = F.regexp_extract(match, rule.pattern, rule.value) if rule.value else match
        return F.struct(F.lit(number).alias("rule"), i.alias("nth"), F.char_length(match).alias("length"), (F.char_length(value) >= rule.least).alias("real"))

    gaps = F.transform(F.split(text, rule.pattern, -1), lambda gap: F.char_length(gap))
    found = F.zip_with(F.transform(matches, measured), F.slice(gaps, 1, F.size(matches)), lambda match, gap: match.withField("gap", gap))
    return F.when(F.contains(text, F.lit(rule.hint)), found).otherwise(F.array()) if rule.hint else found


def find_secrets(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``texts(blob, text)`` with ``spans`` in place of the text, by start and then in the order of the rules.

    Each text is cut at its matches once, and where a match lies is the sum of
    the lengths before it. This runs over one row for each match, so a text may
    hold any number of them.
    """
    every = F.concat(*(_matches(F.col("text"), i, rule) for i, rule in enumerate(rules)))
    rows = texts.withColumn("row", F.monotonically_increasing_id())
    rows = rows.select("blob", "row", F.explode_outer(every).alias("match")).select("blob", "row", "match.*").repartition("row")
    until = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "rule").orderBy("nth"))
    kind = F.element_at(F.array(*(F.lit(rule.kind) for rule in rules)), F.col("rule") + 1)
    span = F.struct((until - F.col("length")).alias("start"), "rule", until.alias("end"), kind.alias("kind")).cast(SPAN)
    spans = F.sort_array(F.collect_list(F.when(F.col("real"), F.col("span"))))
    return rows.withColumn("span", span).groupBy("row", "blob").agg(spans.alias("spans")).drop("row")


def read_ledger(docs: DataFrame, path: str) -> DataFrame:
    """``(rules, blob, spans)``; empty before the first scan."""
    session, schema = docs.sparkSession, f"rules string, blob string, spans array<{SPAN}>"
    try:
        return session.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return session.createDataFrame([], schema)


def scan(docs: DataFrame, ledger: str, text: str = "text", key: str = "doc_id", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row of ``docs``: ``key``, ``blob`` (SHA-256 of the text) and ``spans``.

    Extends the ledger at the path ``ledger`` first. A null text counts as
    empty. Repeated rows repeat their result, and an empty table gives no
    rows. When a scan fails, the next one searches what it had not stored.
    """
    version = rules_version(rules)
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("blob", F.sha2("text", 256))
    known = read_ledger(docs, ledger).filter(F.col("rules") == version)
    unseen = rows.groupBy("blob").agg(F.min("id").alias("holder")).join(known, "blob", "left_anti")
    texts = rows.join(unseen.withColumnRenamed("blob", "wanted"), F.col("id").eqNullSafe(F.col("holder")) & (F.col("blob") == F.col("wanted")))
    found = find_secrets(texts.select("blob", "text"), rules).select(F.lit(version).alias("rules"), "blob", "spans")
    found.write.mode("append").parquet(ledger)

    findings = read_ledger(docs, ledger).filter((F.col("rules") == version) & (F.size("spans") > 0)).select("blob", "spans").distinct()
    joined = rows.select("id", "blob").join(findings, "blob", "left")
    return joined.select(F.col("id").alias(key), "blob", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"))
