"""Packed pieces put back together give every document's tokens once."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from statlake.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
# Made-up texts with runs of blanks, odd white space, special strings and a very long word.
TEXTS = [None, "", " ", "a", "  a  b\n \nc \n d ", "it's  \t x  y z <|endoftext|> 12 345", "Ünï cödé 漢字 🙂 x" * 9, "q" * 5000, "the cat sat. " * 900, "\x1c \x1c a \x85 b"]


def ids_of(text):
    tokenizer = Tokenizer.from_file(PATH.replace(".tiktoken", ".json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("text", TEXTS)
def test_rank_file_gives_the_vocabularys_ids(text):
    assert [*packing.token_ids(packing.encoding(PATH), text), 0] == ids_of(text)


def test_pieces_cover_documents_and_fill_sequences(spark):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS * 20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, offset int").coalesce(2)
    pieces = packing.pack_documents(df, PATH, capacity=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.id].append(p)
        by_sequence[p.sequence_id].append(p)
    wanted = {t: ids_of(t) for t in TEXTS}
    for i, text, _ in rows:
        ids, at = wanted[text], 0
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids)) and p.length > 0
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for sequence in by_sequence.values():
        at = 0
        for p in sorted(sequence, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 64
    total = sum(p.length for p in pieces)
    assert len(by_sequence) <= total // 64 + 2  # one partly empty sequence for each partition


def test_no_rows(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_costs_are_balanced():
    rng = np.random.default_rng(1)
    pieces = packing.balanced_pack(rng.integers(1, 400, 2000).tolist(), 1024)
    cost = defaultdict(float)
    for _, _, length, sequence, _ in pieces:
        cost[sequence] += packing.attention_cost(length)
    values = np.sort(list(cost.values()))[1:]
    assert values.std() / values.mean() < 0.1


def test_documents_stay_whole_where_a_costlier_sequence_has_room():
    lengths = [700] * 100 + [400] * 200 + [300] * 100 + [50] * 496
    pieces = packing.balanced_pack(lengths, 1024)
    assert sum(300 <= k < 400 for k, *_ in pieces) == 100
    assert sum(length for _, _, length, _, _ in pieces) == sum(lengths)
