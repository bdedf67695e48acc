"""Token ids and decoded texts against the tokenizers library, on texts made up for the test."""

import json
import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dugout.llm.bpe_codec import Encoder, decode_ids, encode_texts
from tests.llm.corpora import corpus, frame

ODD = [
    "It's <|endoftext|> a  test,\r\n of 3.5 words and\tmore",
    "x<|startoftext|>y<|endoftext|><|endoftext|>",
    "ΑΣ Σ İstanbul ǅ ﬁ é ́a Å \x00\x1c\x85 ½ ²",
    "нет 東京都 שלום 👩‍👩‍👧 _under__score_ 'Tis we'll WE'LL",
    "a" * 5000,
    "ab" * 3000 + "!?" * 500,
]


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_same_ids_and_texts_as_the_library(spark):
    rows = [*corpus(12), *((5000 + i, x) for i, x in enumerate(ODD)), (None, "no id"), (5000, "a repeated id")]
    found = decode_ids(encode_texts(frame(spark, rows), tokenizer_path()), tokenizer_path()).collect()
    library = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc, ids, library.decode(ids, skip_special_tokens=False)))
    key = lambda r: (r[0] is not None, r[0] or 0, r[2])
    assert sorted(((r.doc_id, r.ids, r.text) for r in found), key=key) == sorted(expected, key=key)


def test_empty_table_and_odd_ids(spark):
    empty = encode_texts(frame(spark, [(1, "x")]).filter(F.lit(False)), tokenizer_path())
    assert decode_ids(empty, tokenizer_path()).count() == 0
    # Null lists and ids, and ids beyond the vocabulary, are made up for the test.
    odd = spark.createDataFrame([(1, None), (2, []), (3, [320, None, 10**8, -5, 320])], "doc_id long, ids array<int>")
    assert [r.text for r in decode_ids(odd, tokenizer_path()).orderBy("doc_id").collect()] == ["", "", "a</w> a</w>"]


def test_every_token_is_what_its_own_text_gives():
    encoder = Encoder(tokenizer_path())
    for text, token in Tokenizer.from_file(tokenizer_path()).get_vocab(with_added_tokens=False).items():
        if text.endswith("</w>"):
            assert encoder.word_ids(text.removesuffix("</w>")) == [token]


def test_other_models_are_refused(tmp_path):
    rules = json.loads(Tokenizer.from_file(tokenizer_path()).to_str())
    rules["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(rules))
    with pytest.raises(ValueError):
        Encoder(str(tmp_path / "reversed.json"))
