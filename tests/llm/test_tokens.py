"""Token counts and files against the tokenizer libraries on whole texts."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from plumage.llm.elias_fano import EliasFano, encode
from plumage.llm.token_counts import token_counts
from plumage.llm.token_files import tokenized

TEXTS = [
    None, "", " ", "  two  spaces ", "line\n\nbreaks\r\n\tand tabs", "<s>signs</s> <|endoftext|>x <|startoftext|>",
    "Don't SHOUT, it's 1234!", "İstanbul, ŉ İ", "X<|ENDOFTEXT|> y<|endoftext|>Z",
    "ΑΣ ΣΑΣ. é́ ̈x   　 \x1c a\x0bb", "日本語 العربية ▁under ▁▁", "x" * 5000, "long text, " * 20_000,
]


def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def documents(spark):
    pick = random.Random(2)
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    rows += [(i * 7, " ".join("".join(pick.choices("abcdeéü.,'!A", k=pick.randint(1, 9))) for _ in range(50))) for i in range(10, 300)]
    return spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_tokens int"), rows


def test_counts(documents):
    table, rows = documents
    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder()}/piece_bpe_32k.model")
    want = {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in rows}
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(table).collect()}
    assert got == want
    assert token_counts(table.limit(0)).collect() == []


def test_files(documents):
    table, rows = documents
    tokenizer, start, want = Tokenizer.from_file(f"{folder()}/word_bpe_49k.json"), 0, {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want[i] = (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in tokenized(table).collect()} == want
    assert tokenized(table.limit(0)).collect() == []


def test_repeated_and_missing_ids(spark):
    rows = [(5, "b"), (5, "a"), (None, "c"), (-2**62, "d"), (2**62, None), (5, "a")]
    got = tokenized(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, -2**62, 5, 5, 5, 2**62]
    assert [r.n_tokens for r in got] == [2, 2, 2, 2, 2, 1]


@pytest.mark.parametrize("size, top", [(0, 1), (1, 1), (1, 2**63), (5000, 10), (5000, 10**9), (3000, 2**63)])
def test_numbers_come_back_from_any_place(size, top):
    values = np.sort(np.random.default_rng(1).integers(0, top, size, np.uint64))
    coded = EliasFano(encode(values))
    for start, stop in [(0, size), (3, 9), (1020, 1030), (1024, 2048), (size - 1, size + 5)]:
        assert coded.select(max(0, start), stop).tolist() == values[max(0, start):stop].tolist()
