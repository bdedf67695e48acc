"""Token shards: an exact round trip, and the wavelet matrix against plain lists."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dugout.llm.token_shards import _Encoder, read_token_shards, token_digests, write_token_shards
from dugout.llm.wavelet import WaveletMatrix
from tests.llm.corpora import corpus, frame


def test_round_trip(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [*corpus(10), (None, "no id"), (5000, "It's <|endoftext|> a  test,\r\n of 3.5 words and\tmore")]
    write_token_shards(frame(spark, rows), str(tmp_path / "shards"), path, end_id=2)
    found = token_digests(read_token_shards(spark, str(tmp_path / "shards"))).collect()
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected


def test_any_characters_are_encoded_as_by_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder, rng = Tokenizer.from_file(path), _Encoder(path), random.Random(4)
    symbols = [*map(chr, range(0x260)), *"aAzZ  'sStT01\n中\u3000\u0301K" * 8, "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(rng.choices(symbols, k=rng.randint(0, 14)))  # made up for the test
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_table(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_shards(frame(spark, [(1, "x")]).filter(F.lit(False)), str(tmp_path / "shards"), path, end_id=2)
    assert token_digests(read_token_shards(spark, str(tmp_path / "shards"))).count() == 0


def test_wavelet_matrix_matches_a_list():
    rng = np.random.default_rng(6)
    for size, top in ((0, 1), (1, 1), (700, 3), (3000, 50_000), (1500, 70_000)):
        plain = rng.integers(0, top, size)
        matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(plain).to_bytes())
        assert matrix.values().tolist() == plain.tolist()
        for at in rng.integers(0, size, 20) if size else []:
            value = int(plain[at])
            places = np.flatnonzero(plain == value)
            assert matrix[int(at)] == value
            assert matrix.count(value) == len(places)
            assert matrix.count(value, int(at)) == (places < at).sum()
            assert [matrix.find(value, k) for k in range(min(len(places), 5))] == places[:5].tolist()
            assert matrix.find(value, len(places)) == -1
