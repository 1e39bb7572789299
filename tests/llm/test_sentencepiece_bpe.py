import os
import random
from array import array

import pytest
import sentencepiece

from cases import ODD_TEXTS, documents, small_documents
from paylake.llm import sentencepiece_bpe as bpe


@pytest.fixture(scope="module")
def model():
    return bpe.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def ids(packed):
    return array("I", packed).tolist()


def test_encodes_like_the_library(model, library):
    encoder, rng = bpe.Encoder(model), random.Random(3)
    alphabets = ["ab ", "aeinrst ", " ", " \n", "the in on er ", "é▁日本 x", "<s>0x41 ", "==--  //", "".join(map(chr, range(32, 127)))]
    texts = [t for t in ODD_TEXTS if t] + ["".join(rng.choices(a, k=rng.randrange(1, 60))) for a in alphabets for _ in range(400)]
    for text in texts:
        assert ids(encoder.encode(text)) == library.encode(text, add_bos=True, add_eos=True), repr(text)


def test_round_trip_of_documents(spark, sf_small, model, library):
    docs = small_documents(spark, sf_small)
    found = bpe.encode_and_decode(docs, model).join(docs.select("doc_id", "text"), "doc_id").collect()
    assert len(found) == docs.count()
    for r in found:
        assert ids(r.ids) == library.encode(r.text or "", add_bos=True, add_eos=True)
        assert r.decoded == (r.text or "")


def test_odd_rows(spark, model):
    docs = documents(spark)
    found = bpe.encode_and_decode(docs, model).collect()
    assert len(found) == docs.count()
    assert {ids(r.ids) == [1, 2] for r in found if r.doc_id in (0, 1)} == {True}
    assert bpe.encode_and_decode(documents(spark, []), model).count() == 0
