"""Token ids against the library that the vocabulary was made for, and the way back. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import tiktoken

from pedalstats.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)


def random_text(draw, tokens):
    size = draw.choice([1, 20, 90, 600])
    kind = draw.randrange(5)
    if kind == 4:  # long words made of tokens
        return b"".join(draw.choice(tokens) for _ in range(size // 4)).decode("utf8", "ignore").replace(" ", "")
    return "".join(draw.choice(["ab", " \n\t ", "=-_*#", "的一是不éüßаяпр's 12"][kind]) for _ in range(size))


def test_tokens_equal_those_of_the_library(spark):
    ranks = byte_pairs.read_ranks(PATH)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw, tokens = random.Random(3), list(ranks)
    texts = [random_text(draw, tokens) for _ in range(500)] + ["", None, "<|endoftext|>", "a" * 5000, "x  " * 900 + "\x1c\x85"]
    docs = spark.createDataFrame(list(enumerate(texts)), "tokens int, text string")
    got = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, PATH), PATH).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r["row"]["tokens"]] or ""
        assert r["tokens"] == library.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()


def test_halves_join_to_the_whole():
    """Joining works wherever a long piece is cut."""
    pairs = byte_pairs.BytePairs(byte_pairs.read_ranks(PATH))
    for piece in (b"internationalisation" * 2, b" " * 70, b"-=" * 30, "неприкосновенность".encode()):
        whole = pairs.merged(piece)
        for cut in range(1, len(piece)):
            assert pairs.joined(pairs.merged(piece[:cut]), pairs.merged(piece[cut:])) == whole


def test_long_texts_are_cut_between_pieces():
    text = "one two  three\n" * 200
    parts = list(byte_pairs._parts(text, 50))
    split = byte_pairs.regex.compile(byte_pairs.PATTERN).findall
    assert len(parts) > 20 and "".join(parts) == text and [p for part in parts for p in split(part)] == split(text)
    assert list(byte_pairs._parts("a" * 300, 50)) == ["a" * 300] and list(byte_pairs._parts("", 50)) == [""]


def test_no_rows(spark):
    empty = byte_pairs.encode_texts(spark.createDataFrame([], "doc_id long, text string"), PATH)
    assert byte_pairs.decode_tokens(empty, PATH).count() == 0
