"""Token ids, files and counts against the tokenizer libraries and plain longest match."""

import hashlib
import json
import random
import tracemalloc
import weakref
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from listingflow.llm import byte_bpe as blocks
from listingflow.llm import pretokens
from listingflow.llm.byte_bpe import byte_bpe, decode_ids, encode_and_decode, encode_documents
from listingflow.llm.token_files import read_token_ids, token_index, write_token_ids
from listingflow.llm.vocabulary import ranks, read_file, vocabulary_file
from listingflow.llm.word_pieces import PieceCounter, count_word_pieces

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture
def odd(texts):
    """Strings made up for the test from signs at which the split pattern turns."""
    random.seed(3)
    signs = "'''sstrevelldm  \n\n\t1²é中!.\x1c\x85\xa0\U0001f600"
    return texts + ["".join(random.choices(signs, k=random.randrange(30))) for _ in range(300)] + ["<|endoftext|>"]


def test_encoding_and_decoding(documents, odd):
    own = tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={},
                            mergeable_ranks=ranks(read_file(vocabulary_file("byte_bpe_50k.tiktoken"))))
    found = {r.doc_id: r for r in decode_ids(encode_documents(documents(odd))).collect()}
    assert len(found) == len(odd)
    for i, text in enumerate(odd):
        assert found[i].ids == own.encode_ordinary(text or "")
        assert bytes(found[i].decoded) == (text or "").encode()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_digests_of_the_corpus(spark, data_root, folder):
    own = tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={},
                            mergeable_ranks=ranks(read_file(vocabulary_file("byte_bpe_50k.tiktoken"))))
    docs = pd.read_parquet(f"{data_root}/{folder}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in byte_bpe(spark, f"{data_root}/{folder}").collect()}
    assert len(found) == len(docs)
    for doc, text in zip(docs.doc_id, docs.text):
        ids = own.encode_ordinary(text or "")
        assert found[doc] == (len(ids), *(hashlib.sha256(x).hexdigest() for x in (
            np.array(ids, "<u4").tobytes(), (text or "").encode())))


def test_repeated_rows_in_separate_partitions(spark):
    rows = spark.createDataFrame([(3, "a b a"), (4, None)], "doc_id long, text string").coalesce(1)
    found = encode_and_decode(rows.unionByName(rows).unionByName(rows)).collect()
    assert sorted((r.doc_id, bytes(r.decoded)) for r in found) == [(3, b"a b a")] * 3 + [(4, b"")] * 3


def test_token_files(spark, documents, odd, tmp_path):
    path = f"{tmp_path}/ids"
    write_token_ids(documents(odd), path)
    own = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    own.encode_special_tokens = True
    ids = {r.doc_id: r.ids for r in read_token_ids(spark, path).collect()}
    index = {r.doc_id: r for r in token_index(spark, path).collect()}
    start = 0
    for i, text in enumerate(odd):
        expected = own.encode(text or "", add_special_tokens=False).ids + [2]
        assert ids[i] == expected
        assert tuple(index[i]) == (i, start, len(expected), zlib.crc32(np.array(expected, "<u4").tobytes()))
        start += len(expected)


def longest_match(word, vocabulary):
    n = 0
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in vocabulary), 0)
        if not size:
            return 1
        word, n = word[size:], n + 1
    return n


def test_piece_counts_are_those_of_longest_match():
    random.seed(5)
    for _ in range(200):
        vocabulary = {"".join(random.choices("abc", k=random.randrange(1, 6))) for _ in range(12)}
        counter = PieceCounter(sorted(vocabulary))
        for _ in range(20):
            word = "".join(random.choices("abc", k=random.randrange(1, 14)))
            assert counter.count(word) == longest_match(word, vocabulary)


def test_word_piece_counts_of_documents(documents, texts):
    vocabulary = set(json.loads(read_file(vocabulary_file("word_bpe_49k.json")))["model"]["vocab"])
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in count_word_pieces(documents(texts)).collect()}
    assert [found[i] for i in (3, 4, 5)] == [(0, 0)] * 3
    assert found[11] == (1, 1) and found[12] == (2, 2)
    assert found[6] == (300, 300) and "same</w>" in vocabulary


def test_empty_table(spark, documents, tmp_path):
    assert encode_documents(documents([])).count() == 0
    assert count_word_pieces(documents([])).count() == 0
    write_token_ids(documents([]), f"{tmp_path}/none")
    assert token_index(spark, f"{tmp_path}/none").count() == 0


def test_classes_of_characters_take_little_memory():
    tracemalloc.start()
    try:
        pretokens._classes.__wrapped__()
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("step", [blocks._list_words, blocks._list_positions])
def test_one_block_of_words_is_in_memory_at_a_time(monkeypatch, step):
    alive, most = weakref.WeakSet(), []

    class Watched(blocks._Block):
        def add(self, piece):
            alive.add(self)
            most.append(len(alive))
            super().add(piece)

    monkeypatch.setattr(blocks, "_Block", Watched)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 100)
    rows = pa.RecordBatch.from_pydict({"doc_id": list(range(3)), "text": ["some words " * 20] * 3})
    assert sum(batch.num_rows for batch in step(iter([rows] * 4)))
    assert len(most) == 4 and max(most) == 1
