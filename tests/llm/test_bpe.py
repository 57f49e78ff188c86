"""Byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from freightline.llm import bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts: runs of one letter, added tokens, white space and letters of all kinds."""
    r = random.Random(3)
    letters = "aaabbeth's 19²½\t\n\r\x0b\x1c\x85\xa0 .,<|>ÀéßİΣςıŁé가中😀ͅ"
    texts = [None, "", " ", "\n\n", "a" * 40, "ΟΔΟΣ", "a<|endoftext|>B <|startoftext|><|endoftext|", "<|ENDOFTEXT|>"]
    texts += ["".join(r.choice(letters) for _ in range(r.randint(1, 60))) for _ in range(400)]
    return texts + ["the weather in the thesaurus " * 20_000]


def test_ids_and_text_equal_the_library(spark, library, odd_texts):
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(odd_texts)] * 2, "doc_id int, text string, ids binary")
    got = bpe.decode(bpe.encode(docs, VOCABULARY), VOCABULARY).collect()
    assert len(got) == 2 * len(odd_texts)
    for row in got:
        want = library.encode(odd_texts[row.id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want and row.n_tokens == len(want)
        assert row.text == library.decode(want, skip_special_tokens=False)


def test_every_document(spark, library, documents, data_root):
    got = {r.doc_id: tuple(r)[1:] for r in bpe.token_ids_job(spark, f"{data_root}/sf0.01").collect()}
    for row in documents.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert got.pop(row.doc_id) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                       hashlib.sha256(text.encode()).hexdigest())
    assert not got


def test_empty_table(spark):
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
