"""Packed sequences hold every token once, fill their tiers, and read back as the tokenizer's ids."""

import collections
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from nimbus.llm import packing
from nimbus.llm.word_pieces import PieceEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [
    "",
    " \n ",
    "DON'T can'T we'RE 12³ ª x<|endoftext|>y z",
    "a\x1cb \x85c\xa0d \x00e x\x7fy \xadz\xad",
    "ΣΑΣ σας İstanbul 東京　café é ﬁ ẞ",
    "naïve,l'été!! 's s'",
    "1" * 5000 + " " + "é" * 3000,
]


def ids_of(tokenizer: Tokenizer, text: str | None) -> np.ndarray:
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")


def test_pieces_give_the_ids_of_whole_texts():
    tokenizer, encoder = Tokenizer.from_file(TOKENIZER), PieceEncoder(TOKENIZER)
    for _ in range(2):  # the second time from known pieces
        found = encoder.encode(pa.array(ODD_TEXTS))
        assert [f.tolist() for f in found] == [ids_of(tokenizer, t).tolist()[:-1] for t in ODD_TEXTS]


@pytest.mark.parametrize("sizes", ["mixed", "alike", "short", "one"])
def test_packing(spark, sizes):
    draw = random.Random(5)
    counts = {
        "mixed": [int(10 ** draw.uniform(0, 4)) for _ in range(300)] + [4095] * 20 + [511] * 40,
        "alike": [2100] * 50,
        "short": [3] * 400,
        "one": [9],
    }[sizes]
    texts = [" ".join(draw.choices(["a", "of", "word", "é"], k=n)) for n in counts]
    if sizes == "mixed":
        texts += [None, *ODD_TEXTS]
    rows = [(k // 2, text, "taken", 1) for k, text in enumerate(texts)]  # each id twice
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string, row int"), TOKENIZER)
    pieces = packed.pieces.collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)

    documents, held = collections.defaultdict(list), collections.defaultdict(list)
    for piece in pieces:
        documents[piece.doc_id, piece.row].append(piece)
        held[piece.sequence_id].append(piece)
    whole = sorted((name, tuple(ids_of(tokenizer, text))) for name, text, *_ in rows)
    read = {s.sequence_id: np.frombuffer(bytes(s.ids), "<u4") for s in packing.sequences(packed).collect()}
    found = []
    for (name, _), own in documents.items():
        parts = []
        for piece in sorted(own, key=lambda p: p.start):
            assert piece.start == sum(map(len, parts))
            parts.append(read[piece.sequence_id][piece.offset : piece.offset + piece.length])
            assert zlib.crc32(parts[-1].tobytes()) == piece.ids_crc32
        found.append((name, tuple(np.concatenate(parts))))
        assert len(found[-1][1]) == own[0].doc_tokens
    assert sorted(found) == whole
    for sequence, own in held.items():
        at = 0
        for piece in sorted(own, key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at == own[0].tier == len(read[sequence]) and at & (at - 1) == 0 and at <= packing.WINDOW
    assert sum(own[0].tier < packing.TIERS[0] for own in held.values()) <= 9


def test_steps_have_the_same_work(spark, monkeypatch):
    monkeypatch.setattr(packing, "STEP_TOKENS", 20_000)
    rows = [(k, "word " * (k * 37 % 5000)) for k in range(200)]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), TOKENIZER)
    work = collections.Counter()
    for piece in packed.pieces.collect():
        work[piece.step] += piece.length
    assert len(work) == -(-sum(work.values()) // 20_000)
    assert max(work.values()) - min(work.values()) <= sum(packing.TIERS) + packing.WINDOW


def test_empty_table(spark):
    packed = packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER)
    assert packed.pieces.count() == 0 and packing.sequences(packed).count() == 0
