import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cases import ODD_TEXTS, documents, small_documents
from paylake.llm import token_shards as shards


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_encodes_like_the_library(tokenizer):
    encoder, library, rng = shards.ByteEncoder(tokenizer), Tokenizer.from_str(tokenizer), random.Random(4)
    spaces = " \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 ᠎ ​   　﻿"
    parts = [*spaces, "  ", "\n\n", "the", "It's", "'ll", "x1", "42", "é", "日本", "🙂", "?!", "<|endoftext|>", "_"]
    texts = [None, *ODD_TEXTS, *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4000))]
    for text, packed in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(packed, np.uint32).tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("kinds", [1, 2, 5, 300])
def test_grammar_round_trip_and_random_access(kinds):
    rng = np.random.default_rng(kinds)
    ids, sizes = rng.integers(0, kinds, 5000).astype(np.uint32), []
    while sum(sizes) < len(ids):
        sizes.append(min(int(rng.integers(1, 90)), len(ids) - sum(sizes)))
    rules, lengths, symbols, left = shards.compress(ids, np.array(sizes), 300)
    assert (shards.expand(symbols, rules, 300) == ids).all()
    assert left.sum() == len(symbols) and (len(symbols) < len(ids) / 2 or kinds == 300)
    ends = np.cumsum(left)
    for i in rng.integers(0, len(sizes), 20):  # documents share no symbol
        assert len(shards.expand(symbols[ends[i] - left[i] : ends[i]], rules, 300)) == sizes[i]
    block = {"symbols": symbols, "rules": rules, "lengths": lengths}
    block = {k: v.astype(np.uint32).tobytes() for k, v in block.items()} | {"terminals": 300}
    for a, b in [(0, 5000), (0, 0), (4999, 5000), (17, 18), *(sorted(rng.integers(0, 5000, 2).tolist()) for _ in range(50))]:
        assert (shards.ids_between(block, a, b) == ids[a:b]).all()


def test_no_frequent_pair_remains():
    """Varied ids, in which every round of replacing removes few symbols."""
    ids = np.random.default_rng(1).zipf(1.3, 60_000).clip(max=3000).astype(np.uint32)
    rules, _, symbols, _ = shards.compress(ids, np.array([len(ids)]), 3001)
    assert (shards.expand(symbols, rules, 3001) == ids).all()
    assert np.unique(symbols[:-1] * 10**6 + symbols[1:], return_counts=True)[1].max() < shards.FREQUENT


@pytest.mark.parametrize("kinds", [1, 3, 50])
def test_whole_blocks_expand_each_rule_once(kinds, monkeypatch):
    """Long runs and copied passages make rules longer than those that are expanded once."""
    passage = np.random.default_rng(kinds).integers(0, kinds, 700)
    ids = np.tile(passage, 40).astype(np.uint32)
    rules, lengths, symbols, _ = shards.compress(ids, np.array([0, len(ids), 0]), 50)
    assert lengths.max() > shards.SHORT_RULE
    expanded, expand = [], shards.expand
    monkeypatch.setattr(shards, "expand", lambda symbols, *rest: expanded.append(symbols) or expand(symbols, *rest))
    found = shards.expand_all(symbols, rules, lengths, 50)
    assert found.dtype == np.uint32 and (found == ids).all()
    assert len(expanded) == 1 and len(np.unique(expanded[0])) == len(expanded[0]) <= 50 + len(rules)
    assert len(shards.expand_all(symbols[:0], rules[:0], lengths[:0], 50)) == 0


def test_keeps_to_the_normalizer(tokenizer):
    lower = json.dumps(json.loads(tokenizer) | {"normalizer": {"type": "Lowercase"}})
    packed = shards.ByteEncoder(lower).encode(["One TWO"])[0]
    assert np.frombuffer(packed, np.uint32).tolist() == Tokenizer.from_str(tokenizer).encode("one two").ids


def test_new_chunks_are_encoded_once(tokenizer):
    encoder = shards.ByteEncoder(tokenizer)
    first = encoder.encode(["one two", " two three"])
    encoder.chunks.model = None  # all chunks are known now
    assert encoder.encode(["one two", " two three"]) == first


def test_words_that_occur_often_are_looked_up_once(tokenizer):
    encoder, asked = shards.ByteEncoder(tokenizer), []

    class Noted(type(encoder.chunks)):
        def __getitem__(self, chunk):
            asked.append(chunk)
            return super().__getitem__(chunk)

    encoder.chunks = Noted(encoder.library)
    encoder.encode(["one two, two é two"] * 50)
    assert (asked.count(" two"), asked.count(" é")) == (2, 1)  # "two," and "two"


def test_chunks_in_use_are_not_forgotten(tokenizer, monkeypatch):
    encoder = shards.ByteEncoder(tokenizer)
    first = encoder.encode(["one two"])
    monkeypatch.setattr(shards, "REMEMBERED", 0)
    encoder.chunks.model = None  # all chunks are known now
    assert [encoder.encode(["one two"]) for _ in range(3)] == [first] * 3


@pytest.mark.parametrize("source", ["small", "odd"])
def test_files_hold_all_ids_in_order(spark, sf_small, scratch_dir, tokenizer, monkeypatch, source):
    monkeypatch.setattr(shards, "BLOCK_TOKENS", 5000)
    docs = small_documents(spark, sf_small) if source == "small" else documents(spark)
    shards.write_token_files(docs, scratch_dir + "/tokens", tokenizer)
    found = sorted(shards.read_token_files(spark, scratch_dir + "/tokens").collect(), key=lambda r: r.start)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    assert [r.doc_id for r in found] == [r.doc_id for r in rows]
    library, at = Tokenizer.from_str(tokenizer), 0
    for r, row in zip(found, rows):
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert (r.start, np.frombuffer(r.ids, np.uint32).tolist()) == (at, ids)
        at += len(ids)


def test_empty_table(spark, scratch_dir, tokenizer):
    shards.write_token_files(documents(spark, []), scratch_dir + "/tokens", tokenizer)
    assert shards.read_token_files(spark, scratch_dir + "/tokens").count() == 0
