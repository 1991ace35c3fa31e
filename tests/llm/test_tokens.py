"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from tillcast.llm.tokens import decode, encode, read_definition


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_same_ids_and_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    known.no_truncation(), known.no_padding()
    pick = random.Random(2)
    texts = [None, "", "  \n", "It's é É ΑΣ 12 日本", "a<|endoftext|>b<|end", "x" * 5000, "THE THE", "a b\x1cc"]
    texts += [" ".join(f"a{chr(c)}b{chr(c)}!" for c in range(at, at + 512) if not 0xD800 <= c < 0xE000)
              for at in range(0, 0x20000, 512)]  # every character in use, and those of no use yet
    texts += ["".join(pick.choice("abcdethinongs ") for _ in range(60)) for _ in range(300)]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, tokens int")
    definition = read_definition(path)
    for row in decode(encode(df, definition), definition).collect():
        ids = known.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(row.tokens) // 4}I", row.tokens)) == ids
        assert row.decoded == known.decode(ids, skip_special_tokens=False)
    assert encode(df.limit(0), definition).count() == 0
