"""Packed sequences: nothing is lost or overlaps, and as few are made as the tokens need."""

import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumage.llm.sequence_packing import Packer, pack_documents, packed_sequences


def sum_of_squares(gaps, length):
    return sum(gaps.count(g) ** 2 for g in range(1, length))


@given(st.lists(st.integers(1, 12), max_size=60))
def test_pieces_go_where_the_squares_become_smallest(sizes):
    packer, gaps = Packer(12), []
    for size in sizes:
        sequence, offset = packer.place(size)
        fits = [i for i, gap in enumerate(gaps) if gap >= size]
        if fits:
            results = {i: sum_of_squares([g - size if i == j else g for j, g in enumerate(gaps)], 12) for i in fits}
            assert results[sequence] == min(results.values())
        else:
            assert sequence == len(gaps)
            gaps.append(12)
        assert offset == 12 - gaps[sequence]
        gaps[sequence] -= size


@pytest.mark.parametrize("group_pieces", [20_000, 40])
def test_sequences_hold_all_tokens(spark, group_pieces):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, "word " * (i * 7 % 50)) for i in range(200)] + [(7, "a b"), (7, "a b"), (None, None), (None, "x"), (900, "go on " * 700)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, length int")
    pieces = pack_documents(table, path, length=64, group_pieces=group_pieces).persist()
    found, taken = {}, {}
    for p in pieces.collect():
        assert p.start == 64 * p.piece and 0 < p.length <= 64
        found.setdefault((p.doc_id, p.piece), []).append(np.frombuffer(p.ids, "<u4").tolist())
        taken.setdefault(p.sequence_id, []).append((p.offset, p.length))
    tokenizer, wanted = Tokenizer.from_file(path), {}
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), 64)):
            wanted.setdefault((doc_id, piece), []).append(ids[at:at + 64])
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in wanted.items()}
    for parts in taken.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    total = sum(len(ids) for same in wanted.values() for ids in same)
    groups = -(-len(wanted) // group_pieces)
    assert len(taken) <= -(-total // 64) + 3 * groups
    whole = packed_sequences(pieces).collect()
    assert sum(len(s.ids) // 4 for s in whole) == total and {s.sequence_id for s in whole} == set(taken)
    assert all(s.ends[-1] == len(s.ids) // 4 for s in whole)
    pieces.unpersist()


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
