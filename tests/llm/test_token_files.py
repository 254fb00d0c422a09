"""Simple-8b and token files are exact round trips."""

import os
import random
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hyperweave.llm import simple8b
from hyperweave.llm.token_files import TextEncoder, read_token_counts, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 60_000), st.integers(0, 2**64 - 1)), max_size=300), st.integers(1, 30))
def test_ids_round_trip(ids, times):
    ids = np.array(ids * times, np.uint64)
    words, starts, wide = simple8b.encode(ids)
    assert (simple8b.decode(words, wide) == ids).all() and len(starts) == -(-len(ids) // simple8b.RUN)
    first, end = len(ids) // 3, len(ids) - len(ids) // 5
    assert (simple8b.decode_range(words, starts, wide, first, end) == ids[first:end]).all()


def test_small_ids_share_words():
    assert len(simple8b.encode(np.zeros(1020, np.uint64))[0]) == 17
    assert len(simple8b.encode(np.full(1000, 40_000))[0]) == 334  # three of 20 bits in each


def differing(encoder, texts):
    """Texts whose ids differ from those that the tokenizer gives them whole."""
    ids, counts = encoder.encode(pa.array(texts))
    each = np.split(ids, np.cumsum(counts)[:-1])
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    return [t for t, a, b in zip(texts, each, whole, strict=True) if a.tolist() != b.ids]


def test_every_letter_before_a_mark_and_random_texts():
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    assert encoder.by_word
    letters = [chr(c) for c in range(0x3000) if unicodedata.category(chr(c))[0] in "LM"]
    assert differing(encoder, [f"Tak{c}. Geldi {c}! {c.upper()}), x" for c in letters]) == []
    rng = random.Random(3)
    signs = [*"aAbsStTdDmlLveErR '\"\n\t.,!?-0123İΣσßéÉ", "\u0301", "\u00a0", "\u2028", "\x85", "हि", "が", "か\u3099", "<|endoftext|>", "<|EndOfText|>", "<|"]
    texts = ["".join(rng.choices(signs if i % 2 else signs + letters, k=rng.randint(0, 30))) for i in range(20_000)]
    assert differing(encoder, texts) == []


def test_files_hold_what_the_tokenizer_returns(spark, tmp_path):
    texts = [None, "", " ", "Hello, world. It's 3.14!", "a.b c,d ... (x) it's. So, I'm.", "ÜBER straße x y\x0bz\x1cq\x85w", "end.\n\nnext,\tline. ", "I.E., U.S., e.g. x.,. y"]
    texts += ["İstanbul é é ß. ﬁn.", "日本語。テキスト, 漢字.", "😀. 😀, ok", "<|endoftext|> <|startoftext|>. x", "word " * 50_000, "x" * 3000, "Hello, world. It's 3.14!"]
    docs = spark.createDataFrame([(3 * i - 4, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, part int, words string")
    write_token_files(docs.repartition(4), str(tmp_path / "ids"), TOKENIZER, end_id=2)
    got = {r.doc_id: r for r in read_token_counts(spark, str(tmp_path / "ids")).collect()}
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        r = got[3 * i - 4]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)


def test_no_rows_and_null_and_repeated_ids(spark, tmp_path):
    docs = spark.createDataFrame([(None, "b"), (1, "a"), (1, "a")], "doc_id long, text string")
    write_token_files(docs, str(tmp_path / "some"), TOKENIZER, end_id=2)
    assert sorted((r.start, r.n_tokens) for r in read_token_counts(spark, str(tmp_path / "some")).collect()) == [(0, 2), (2, 2), (4, 2)]
    write_token_files(docs.limit(0), str(tmp_path / "none"), TOKENIZER, end_id=2)
    assert read_token_counts(spark, str(tmp_path / "none")).count() == 0
