"""Token files and packing against encoding each text whole."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from arrivals_mart.llm import best_fit, packing, static_ans, token_files
from arrivals_mart.llm.token_ids import encoder, tokenizer_file


def whole(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_word_reuse_gives_the_ids_of_whole_texts():
    letters = [" ", "\n", "a", "b'", "s", "1", "é", "́", "\x1c", "\t", ".", "日", " ", "_", "²", "<|endoftext|>"]
    draw = random.Random(1)
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 14))) for _ in range(3000)]
    ids, starts = encoder(tokenizer_file()).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == whole(texts)


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 65_536, 65_537, 150_000])
@pytest.mark.parametrize("distinct", [1, 7, 50_000])
def test_entropy_coding_round_trip(n, distinct):
    ids = np.minimum(np.random.default_rng(n).zipf(1.2, n), distinct).astype(np.uint32)
    segment = static_ans.encode(ids)
    assert np.array_equal(static_ans.decode(segment), ids)
    assert np.array_equal(static_ans.decode(segment, 1, 2), ids[65_536 : 2 * 65_536])


def test_damaged_block_is_noticed():
    segment = bytearray(static_ans.encode(np.arange(1000, dtype=np.uint32)))
    segment[-5] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        static_ans.decode(bytes(segment))


def test_token_files_round_trip(spark, odd_docs, no_docs, tmp_out):
    token_files.write_token_files(odd_docs, f"{tmp_out}/ids", tokenizer_file(), end_id=0)
    rows = token_files.read_token_files(spark, f"{tmp_out}/ids").orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in odd_docs.collect()), key=lambda i: -1 if i is None else i)
    got = sorted(np.frombuffer(r.ids, "<u4").tolist() for r in rows)
    assert got == sorted(ids + [0] for ids in whole([r.text for r in odd_docs.collect()]))
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) // 4 for r in rows)])[:-1].tolist()
    token_files.write_token_files(no_docs, f"{tmp_out}/none", tokenizer_file())
    assert token_files.read_token_files(spark, f"{tmp_out}/none").count() == 0


def test_first_fit_decreasing_equals_a_plain_search():
    sizes = np.random.default_rng(3).integers(1, 101, 400)
    room, expected = [], {}
    for item in np.argsort(-sizes, kind="stable"):
        b = next((b for b, free in enumerate(room) if free >= sizes[item]), len(room))
        room += [100] * (b == len(room))
        expected[item] = (b, 100 - room[b])
        room[b] -= sizes[item]
    bins, starts = packing.first_fit_decreasing(sizes, 100)
    assert {i: (b, s) for i, (b, s) in enumerate(zip(bins, starts, strict=True))} == expected


def test_packed_pieces_hold_every_id_once(odd_docs, no_docs):
    pieces = packing.pack_documents(odd_docs, tokenizer_file(), sequence_length=64, end_id=1).collect()
    total = sum(len(ids) + 1 for ids in whole([r.text for r in odd_docs.collect()]))
    assert sum(p.length for p in pieces) == total and all(len(p.ids) == 4 * p.length for p in pieces)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 64
    long = sorted((p.start, p.length, p.ids) for p in pieces if p.doc_id == 6)
    assert np.frombuffer(b"".join(ids for _, _, ids in long), "<u4").tolist() == whole([odd_docs.where("doc_id = 6").first().text])[0] + [1]
    assert packing.pack_documents(no_docs, tokenizer_file()).count() == 0


def plain_best_two_fit(sizes, capacity):
    """The same packing by plain search; the fill of each bin in turn."""
    left, fills = sorted(sizes, reverse=True), []
    while left:
        packed = []
        while fit := [s for s in left if s <= capacity - sum(packed)]:
            packed.append(fit[0])
            left.remove(fit[0])
        gap, smallest = capacity - sum(packed), packed[-1]
        pairs = [a + b for i, a in enumerate(left) for b in left[i + 1 :] if smallest < a + b <= smallest + gap]
        if gap and pairs:
            # Of the pairs with the greatest sum, the one with the largest document.
            total = max(pairs)
            first = max(a for i, a in enumerate(left) for b in left[i + 1 :] if a + b == total)
            packed.pop()
            for size in (first, total - first):
                left.remove(size)
                packed.append(size)
            left = sorted([*left, smallest], reverse=True)
        fills.append(sum(packed))
    return fills


@pytest.mark.parametrize("seed", range(40))
def test_best_two_fit_equals_a_plain_search(seed):
    draw = np.random.default_rng(seed)
    capacity = int(draw.integers(1, 60))
    sizes = draw.integers(1, capacity + 1, draw.integers(0, 70))
    bins, starts = best_fit.best_two_fit(sizes, capacity)
    fills = []
    for b in range(bins.max(initial=-1) + 1):
        held = np.flatnonzero(bins == b)
        held = held[np.argsort(starts[held])]
        assert starts[held].tolist() == (np.cumsum(sizes[held]) - sizes[held]).tolist()
        fills.append(int(sizes[held].sum()))
    assert fills == plain_best_two_fit(sizes.tolist(), capacity)


def test_only_documents_over_the_length_are_cut(odd_docs, no_docs):
    pieces = best_fit.pack_whole_documents(odd_docs, tokenizer_file(), sequence_length=64, end_id=0).collect()
    texts = [r.text for r in odd_docs.collect()]
    assert sum(p.piece == 0 for p in pieces) == len(texts)
    assert sum(p.length for p in pieces) == sum(len(ids) + 1 for ids in whole(texts))
    assert all(p.length == 64 for p in pieces if p.piece > 0)
    for sequence in {p.sequence_id for p in pieces}:
        held = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        ends = np.cumsum([0, *(n for _, n in held)])
        assert [o for o, _ in held] == ends[:-1].tolist() and ends[-1] <= 64
    long = sorted((p.piece, p.start, p.ids) for p in pieces if p.doc_id == 6)
    assert np.frombuffer(b"".join(ids for _, _, ids in long), "<u4").tolist() == whole([texts[6]])[0] + [0]
    assert best_fit.pack_whole_documents(no_docs, tokenizer_file()).count() == 0
