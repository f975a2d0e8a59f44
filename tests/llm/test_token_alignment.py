"""Aligned tokens against whole texts tokenized by the libraries and compared pair by pair."""

import hashlib
from collections import Counter, defaultdict

import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from listingflow.llm.token_alignment import align_tokenizers, token_alignment
from listingflow.llm.vocabulary import byte_letters, vocabulary_file


def plain(texts: dict):
    first = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=vocabulary_file("piece_bpe_32k.model"))
    value = {letter: byte for byte, letter in byte_letters().items()}

    def a_bytes(i):
        return bytes(value[c] for c in first.id_to_token(i))

    def b_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    docs, count = {}, Counter()
    for doc, text in texts.items():
        a, b = first.encode(f" {text}", add_special_tokens=False).ids if text else [], second.encode(text) if text else []
        whole = f" {text}".encode()
        if not text or b"".join(map(a_bytes, a)) != whole or b"".join(map(b_bytes, b)) != whole:
            docs[doc] = None
            continue
        ends = [[], []]
        for ids, out, size in ((a, ends[0], a_bytes), (b, ends[1], b_bytes)):
            at = 0
            for i in ids:
                at += len(size(i))
                out.append(at)
        links, i, j, groups, start = [], 0, 0, [], (0, 0)
        while i < len(a):
            links.append((a[i], b[j]))
            x, y = ends[0][i], ends[1][j]
            i, j = i + (x <= y), j + (y <= x)
            if x == y:
                groups.append(",".join(map(str, a[start[0]:i])) + "|" + ",".join(map(str, b[start[1]:j])))
                start = i, j
        docs[doc] = len(a), len(b), groups, links
        count.update(links)
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return {doc: (0,) * 6 + ("",) if found is None else (
        found[0], found[1], len(found[2]), len(found[3]), sum(count[p] == most[p[1]] for p in found[3]),
        sum(count[p] for p in found[3]), hashlib.sha256(";".join(found[2]).encode()).hexdigest()) for doc, found in docs.items()}


@pytest.fixture
def mixed(texts):
    """Texts made up for the test: signs of several bytes, spaces in every place, special strings."""
    return texts + ["  two  spaces  ", " lead", "trail ", "\n \n x", "日本 語\U0001f600\U0001f9d1‍\U0001f680 中", "<|endoftext|> <s> a </s>",
                    "▁ sign", "a　b", "tab\tand \x1c sign", "\x00", " ", "naïve" * 50, "é" * 3000, "word " * 9000]


@pytest.mark.parametrize("block_bytes", [8 << 20, 1])
def test_tokens_and_links(documents, mixed, block_bytes):
    found = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(documents(mixed), block_bytes=block_bytes).collect()}
    assert found == plain(dict(enumerate(mixed)))


def test_empty_table(documents):
    assert align_tokenizers(documents([])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_the_corpus(spark, data_root, folder):
    docs = pd.read_parquet(f"{data_root}/{folder}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment(spark, f"{data_root}/{folder}").collect()}
    assert found == plain(dict(zip(docs.doc_id.tolist(), docs.text)))
