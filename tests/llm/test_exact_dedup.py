import hashlib
from collections import defaultdict

import pytest

from cases import documents, small_documents
from paylake.llm import exact_dedup


def expected(rows):
    ids = defaultdict(list)
    for r in rows:
        ids[r.text or ""].append(r.doc_id)
    out = []
    for r in rows:
        same = ids[r.text or ""]
        keep = max((i for i in same if i is not None), default=None)
        out.append((r.doc_id, keep, len(same), r.doc_id == keep, hashlib.sha256((r.text or "").encode()).hexdigest()))
    return out


@pytest.mark.parametrize("source", ["made", "small"])
def test_classes_match_grouping_by_text(spark, sf_small, source):
    docs = documents(spark) if source == "made" else small_documents(spark, sf_small)
    found = [tuple(r) for r in exact_dedup.text_classes(docs).collect()]
    assert sorted(found, key=repr) == sorted(expected(docs.collect()), key=repr)


def test_smallest_id_can_stay_instead(spark):
    docs = spark.createDataFrame([(5, "a"), (3, "a"), (9, "b")], "doc_id bigint, text string")
    found = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.text_classes(docs, keep="smallest").collect()}
    assert found == {5: (3, False), 3: (3, True), 9: (9, True)}


def test_one_text_in_most_rows(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "if(id % 10 < 7, 'hot', cast(id as string)) as text")
    hot = exact_dedup.text_classes(docs).filter("group_size > 1").collect()
    assert len(hot) == 14_000 and {(r.keep_id, r.group_size) for r in hot} == {(19_996, 14_000)}


def test_dropping_copies_keeps_columns_and_rows_without_id(spark):
    docs = documents(spark)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert None in ids and 7 not in ids and 8 in ids and 0 not in ids and 1 in ids


def test_one_row_of_each_text_stays(spark):
    rows = [(5, "a"), (5, "b"), (9, "a"), (9, "a"), (None, "a"), (None, "c"), (None, "c"), (7, None), (None, "")]
    kept = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(5, "b"), (9, "a"), (None, "c"), (7, None)], key=repr)


def test_empty_table(spark):
    assert exact_dedup.text_classes(documents(spark, [])).count() == 0


def test_runs_are_merged_in_sorted_order(spark):
    plan = exact_dedup.text_classes(documents(spark))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortAggregate") == 6 and "HashAggregate" not in plan
