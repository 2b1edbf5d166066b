"""Token counts against the library's own encoding of each whole text."""

import os

import pytest
from tokenizers import Tokenizer

from resalelens.llm.tokens import token_counts

TEXTS = [
    (1, "The quick brown fox."), (2, ""), (3, None), (4, "   \n\t  "), (5, "don't stop!!! it's 3.14% *** ###"),
    (6, "a<|endoftext|>b <|startoftext|> c"), (7, "été Straße niño İstanbul 東京 🙂🙂"), (7, "été Straße niño İstanbul 東京 🙂🙂"),
    (8, "word " * 3000), (9, "x" * 5000), (10, "a b c\x01d\x00e\r\nf\x85g"), (None, "No id..."), (12, "a <|ENDOFTEXT|> B <|EndOfText|>x"), (11, "A.B.C. ... 'quoted,' (end)."),
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_whole_text_encoding(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in TEXTS], "doc_id long, text string, n_tokens string")
    tok = Tokenizer.from_file(path)
    want = [(i, len((t or "").encode()), n := len(tok.encode(t or "", add_special_tokens=False).ids), n > 100) for i, t in TEXTS]
    got = [tuple(r) for r in token_counts(docs, path, limit=100).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
