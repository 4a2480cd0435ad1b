"""Both tokenizers against the public libraries that read the same files, and round trips."""

import os
import random

import numpy as np
import pytest
import tiktoken
import tokenizers

from agrolake.llm.byte_bpe import SPLIT, ByteBpe, encode_documents, load_ranks
from agrolake.llm.word_tokens import WordBpe, count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
DRAW = random.Random(1)
TEXTS = [
    "", "  ", " a  b", "a\n  b\n", "it's we'll 'really \n's x", "\x1c a\x1cb \x85\xa0c", "aaaaaaaa bbbb", "ΑΣ Σ ΟΔΟΣ. İstanbul é ́x",
    "<|endoftext|>a <|startoftext|><|endoftext|> b<|endoftext|>", "½ ² Ⅷ ١٢٣ 12345", "日本語 テスト 🙂🙂🙂", "a" * 5000, "ab" * 3000 + "!" * 999,
    *("".join(DRAW.choice("ab 'st\n\t  .,12é　ΣZ") for _ in range(DRAW.randint(0, 40))) for _ in range(1000)),
]


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")


def test_byte_ids_match_and_decode(ranks):
    own, library = ByteBpe(ranks), tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    for learned in (False, True):
        if learned:
            own.learn(TEXTS)
        for text in TEXTS:
            ids = own.encode(text)
            assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text[:50]
            assert own.decode(ids) == text.encode()


def test_merges_that_make_a_lower_rank_possible():
    """Vocabularies made up for the test, whose ranks don't follow the order in which tokens can arise."""
    lower = 0
    for seed in range(40):
        draw = random.Random(seed)
        joined = list(dict.fromkeys(bytes(draw.choice(b"abc") for _ in range(draw.randint(2, 5))) for _ in range(25)))
        made = {bytes([b]): b for b in range(256)} | {token: 256 + k for k, token in enumerate(joined)}
        own, library = ByteBpe(made, ".+"), tiktoken.Encoding("made", pat_str=".+", mergeable_ranks=made, special_tokens={})
        pieces = ["".join(draw.choice("abc") for _ in range(draw.randint(1, 30))) for _ in range(100)]
        alone = own.merge
        own.merge = lambda piece: calls.append(piece) or alone(piece)
        calls = []
        assert [np.frombuffer(x, "<u4").tolist() for x in own.merge_all([p.encode() for p in pieces])] == [library.encode_ordinary(p) for p in pieces]
        lower += len(calls)
    assert lower > 100


def test_word_counts_match():
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as f:
        source = f.read()
    expected = [len(x.ids) for x in tokenizers.Tokenizer.from_str(source).encode_batch(TEXTS, add_special_tokens=False)]
    assert WordBpe(source).count(TEXTS) == expected


def test_rows_without_text_and_repeated_rows(spark, ranks):
    docs = spark.createDataFrame([(1, None, 5), (2, "ab ab", 5), (2, "ab ab", 5), (None, "", 5)], "doc_id long, text string, n_tokens int")
    got = encode_documents(docs, ranks).collect()
    assert sorted((r["n_tokens"], bytes(r["decoded"])) for r in got) == [(0, b""), (0, b""), (2, b"ab ab"), (2, b"ab ab")]
    assert sorted(map(tuple, encode_documents(docs, ranks, decoded=False).select("n_tokens").collect())) == [(0,), (0,), (2,), (2,)]
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as f:
        counts = count_tokens(docs, f.read()).collect()
    assert sorted((r["n_bytes"], r["n_tokens"]) for r in counts) == [(0, 0), (0, 0), (5, 2), (5, 2)]
    assert encode_documents(docs.limit(0), ranks).count() == 0
