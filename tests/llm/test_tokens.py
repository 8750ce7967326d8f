import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.odd_rows import documents, empty
from vitrina.llm import token_counts
from vitrina.llm.packing import _encoding, encode, pack_sequences, plan_packs, tokenized_pieces
from vitrina.llm.piece_codec import MarkedWords, decode_pieces, encode_pieces
from vitrina.llm.token_counts import TokenCounter, count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def mixtures(n):
    rng = random.Random(7)
    return ["".join(rng.choice("ab ▁é\n.,etha1日😀 ") for _ in range(rng.randint(0, 40))) for _ in range(n)]


def test_encoding_and_decoding_equal_the_library(spark, library):
    docs = documents(spark, mixtures(300))
    ids = docs.select("text", encode_pieces(F.col("text"), MODEL).alias("ids"))
    for text, got, decoded in ids.select("text", "ids", decode_pieces(F.col("ids"), MODEL)).collect():
        want = library.encode(text or "")
        assert got == want
        assert decoded == (library.decode(want) if want else "")
    assert empty(spark).select(encode_pieces(F.col("text"), MODEL)).collect() == []


def test_word_table_stays_bounded(library):
    words = MarkedWords(MODEL, limit=10, longest=8)
    for text in mixtures(200):
        assert np.frombuffer(words.encode(text), "<i4").tolist() == library.encode(text)
        assert len(words) <= 10 + 41 and all(len(w) <= 8 for w in words)


def test_counts_equal_the_library_for_any_chunks(spark, library, monkeypatch):
    docs = documents(spark)
    for text, n in docs.select("text", count_tokens(F.col("text"), MODEL)).collect():
        assert n == len(library.encode(text or ""))
    for size in (1, 3, 17):
        monkeypatch.setattr(token_counts, "CHUNK", size)
        counter = TokenCounter(MODEL, limit=500)
        assert all(counter.count(t) == len(library.encode(t)) for t in mixtures(300))


def test_summaries_compose_in_any_grouping(library):
    counter = TokenCounter(MODEL)
    for text in mixtures(100):
        a, b, c = (counter.summary(part) for part in (text[:9], text[9:15], text[15:]))
        assert counter.compose(counter.compose(a, b), c) == counter.compose(a, counter.compose(b, c))


def test_pieces_hold_every_id_once(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = documents(spark, mixtures(200)).where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = tokenized_pieces(docs, RANKS, capacity=64, end_id=1)
    found = {}
    for row in pieces.orderBy("doc_id", "start").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length <= 64 and row.start == len(found.setdefault(row.doc_id, []))
        found[row.doc_id] += ids
    for doc_id, text in docs.select("doc_id", "text").collect():
        assert found[doc_id] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert tokenized_pieces(empty(spark), RANKS).count() == 0


def test_sequences_are_full_and_without_gaps(spark):
    rng = random.Random(3)
    rows = [(i % 40, rng.choice([1, 7, 30, 30, 30, 64, rng.randint(1, 64)]), "x") for i in range(800)]
    packed = pack_sequences(spark.createDataFrame(rows, "doc_id long, length long, offset string"), ["doc_id"], 64).collect()
    assert len(packed) == 800
    by_sequence = {}
    for row in packed:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(length for _, length, _ in rows) / 64 / len(by_sequence) > 0.95
    none = spark.createDataFrame([], "doc_id long, length long")
    assert pack_sequences(none, ["doc_id"], 64).count() == 0
    with pytest.raises(ValueError):
        pack_sequences(spark.createDataFrame([(1, 65)], "doc_id long, length long"), ["doc_id"], 64)


def test_equal_lengths_share_sequences():
    places = plan_packs({10: 1000}, 100)
    assert sum(p.count for p in places) == 1000
    assert max(p.first_sequence + p.count for p in places) == 100




@pytest.mark.parametrize("space", [" ", "\n", "\t", "　", " \n"])
def test_very_long_white_space_is_encoded_as_the_library_does(space):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    long = space * (1_000_000 // len(space))
    for text in (long, f"word{long}", f"{long}word", f"a  {long}\n{long}.b", f"a{long}<|endoftext|>{long}é", f"x{space * 12_000}'s"):
        assert encode(_encoding(RANKS), text).tolist() == reference.encode(text, add_special_tokens=False).ids
