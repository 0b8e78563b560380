"""Packed pieces hold every token once, with the ids of the tokenizer."""

import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from eventide.llm import packing


def test_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Plain words, and more.", None, "", "İstanbul it's 1,2 <|endoftext|> x!?", "long text " * 900, "ñ. é### don't."] * 3
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(rows, path, capacity=256).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s:s + n]) for s, n in zip(own.start, own.length)]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 256


def test_ids_are_the_tokenizers():
    """Random runs of letters, marks and special tokens, made up to cross every border."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    bits = ["İ", "I", "a", "b", "é", "E\u0301", "Σ", "ß", "\u0301", "'s", "'T", ".", ",", "1", "23", "<|endoftext|>", "<|ENDOFTEXT|>", "<", "中", "😀", " ", "\n", "\t", "\u00a0", "´", "ﬁ", "#", "-"]
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(bits, rng.integers(0, 25))) for _ in range(5000)] + [None]
    ids, first = packing.WordTokenizer(path).encode(pa.array(texts))
    want = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [e.ids for e in want]
