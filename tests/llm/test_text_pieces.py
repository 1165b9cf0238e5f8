"""Texts encoded piece by piece have the ids of the whole text."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from clicklens.llm.token_file import canonical_codes, code_lengths, decoding_table, pack, stretches, unpack
from clicklens.llm.tokenize import text_encoder, tokenizer_path

# Made up for the test: letters that change or combine, contractions, digits, marks and odd spaces.
PARTS = ["a", "B", "don't", "'s", "12", "²", "_", " ", "  ", "\n", "\r\n", "\t", ",", ".", "!?", "é", "̸", "=",
         "하", "ᆫ", "Σ", "İ", " ", "日本", "😀", "\x1c", "<|endoftext|>", "</w>", "ß", "ﬁ"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name):
    with open(tokenizer_path(name), "rb") as f:
        vocabulary = f.read()
    draw = random.Random(4)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 12))) for _ in range(5000)]
    texts += ["".join(draw.choices("aEnrstÉéßøŁłİıŉǅǆ  ", k=draw.randint(1, 9))) for _ in range(5000)]
    whole = Tokenizer.from_str(vocabulary.decode())
    whole.encode_special_tokens = True
    want = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in text_encoder(vocabulary)(texts)] == want


def test_documents_packed_together_are_read_one_by_one():
    draw = np.random.default_rng(3)
    documents = [draw.geometric(0.01, n).astype(np.uint16) for n in (1, 700, 0, 256, 257, 5)]
    lengths = code_lengths(np.bincount(np.concatenate(documents)))
    packed = pack(documents, canonical_codes(lengths), lengths)
    table = decoding_table(lengths)
    for ids, (bits, offsets) in zip(documents, packed, strict=True):
        assert len(bits) == (lengths[ids].sum() + 7) // 8
        assert unpack(bits, offsets, stretches(np.array([len(ids)])), table).tolist() == ids.tolist()
