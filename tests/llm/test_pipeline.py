import corpus_pipeline
from cases import documents
from paylake.llm import decontaminate, simhash


def test_stages_keep_clean_documents_and_their_columns(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns
        assert kept.count() > 0.8 * docs.count()


def test_run_applies_every_stage(spark, sf_small):
    found = corpus_pipeline.run(spark, sf_small)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert 0 < found.count() == found.select("decoded_sha256").distinct().count()


def test_stages_accept_odd_and_empty_tables(spark, sf_small):
    for texts in ([None, "", "a b c", "a b c", "x" * 3000], []):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, documents(spark, texts), sf_small).count()


def test_other_texts_under_a_dropped_id_stay(spark):
    """Two documents share an id, and only one of them is a near copy or holds a benchmark passage."""
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(3, passage), (5, passage.upper() + "!"), (5, "something else entirely, in a few words of its own")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(map(tuple, simhash.drop_near_copies(docs).collect())) == sorted([rows[0], rows[2]])
    benchmark = spark.createDataFrame([(1, passage)], "item_id int, text string")
    assert [tuple(r) for r in decontaminate.drop_contaminated(docs, benchmark).collect()] == [rows[2]]
