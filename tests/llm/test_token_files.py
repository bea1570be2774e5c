"""Token files: wavelet matrices against plain arrays, and whole round trips."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridegrid.llm import token_files


@pytest.mark.parametrize("ids", [[], [0], [0, 0, 0], [5, 1, 5, 1023, 0], None])
def test_wavelet_matrix(ids):
    ids = np.random.default_rng(2).integers(0, 300, 5000) if ids is None else np.array(ids)
    ids = ids.astype(np.uint16)
    docs, ends = [7, None, 9], np.array([0, len(ids) // 2, len(ids)])
    found, found_ends, matrix = token_files.read_file(token_files.write_file(docs, ends, ids))
    assert found == docs and found_ends.tolist() == ends.tolist()
    assert matrix.ids().tolist() == ids.tolist()
    assert matrix.access(np.arange(len(ids))).tolist() == ids.tolist()
    for token in {*ids[:50].tolist(), 299, 5000}:
        places = np.flatnonzero(ids == token).tolist()
        assert matrix.find(token).tolist() == places and matrix.count(token) == len(places)


def test_damaged_files_are_refused():
    data = token_files.write_file([1], np.array([3]), np.array([4, 5, 6], np.uint16))
    for broken in (data[:-1], b"x" + data[1:]):
        with pytest.raises(ValueError):
            token_files.read_file(broken)


@pytest.fixture(scope="module")
def texts():
    """Invented texts with odd characters, very long words, nulls and repeated ids."""
    random = np.random.default_rng(8)
    letters = list("abcdeABC'éßΣσς中文0129 \n\t .,<|>") + ["́", " ", " ", "<|endoftext|>", " ", " "]
    made = ["".join(random.choice(letters, random.integers(1, 200))) for _ in range(300)]
    made += [None, "", " ", "x" * 30_000, "It's ΟΔΟΣ ΟΔΟΣ. <|ENDOFTEXT|>", "word " * 50_000, *made[:20]]
    rows = [(i * 7 % 1000, t, "clash") for i, t in enumerate(made)]
    return rows + [(3, "again", None), (3, "again", None), (None, "no id", None)]


def test_documents_come_back_from_files(spark, texts, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 20_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = [(d, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for d, t, _ in texts]
    frame = spark.createDataFrame(texts, "doc_id long, text string, ids string").repartition(3)
    files = token_files.write_token_files(token_files.encode_texts(frame, path, 1)).cache()
    assert files.count() > 3

    rows = sorted(token_files.token_digests(files).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted((d for d, _ in expected), key=lambda d: (d is not None, d))
    assert [r["start"] for r in rows] == np.r_[0, np.cumsum([r["n_tokens"] for r in rows])][:-1].tolist()
    assert sorted((r["doc_id"] or -1, r["n_tokens"], r["ids_crc32"]) for r in rows) == sorted(
        (d or -1, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for d, ids in expected)

    token = expected[-1][1][0]
    assert sorted((r["doc_id"] or -1, r["place"]) for r in token_files.find_token(files, token).collect()) == sorted(
        (d or -1, i) for d, ids in expected for i, t in enumerate(ids) if t == token)


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = token_files.encode_texts(spark.createDataFrame([], "doc_id long, text string"), path, 1)
    assert token_files.token_digests(token_files.write_token_files(encoded)).count() == 0
