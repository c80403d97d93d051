"""Token ids equal those of the tokenizer libraries, and packing wastes little room."""

import os
import random
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from ledgerlens.llm import byte_bpe as bb
from ledgerlens.llm import token_packing as tp
from ledgerlens.llm.common import tokenizer_dir
from ledgerlens.llm.sequence_plan import plan_sequences

# Texts made up to be awkward for tokenizers.
ODD_TEXTS = [
    "",
    " ",
    "Plain words, and a number 12345.",
    "don't WON'T it'S  two  spaces\t\ttabs\n\n\nlines \r\n end ",
    "naïve Straße ÉCOLE İstanbul ǅ ﬁ ½ ² ①",
    "日本語のテキスト 한국어 العربية हिन्दी ไทย",
    "emoji 👩‍👩‍👧 🇩🇪 ​﻿ \x00 \x85    x",
    "<|endoftext|> <|startoftext|></w> a</w>b _x_ a_b 3.14e-10 a1b2",
    "é combining i̇ à́",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "abcabcabd" * 400,
    "=" * 999 + "-" * 77 + " " * 500 + "x",
]


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    letters = "abcdeéßİ日म ًT'.,!-_ \n\t019👍"
    return ["".join(rng.choices(letters, k=rng.randint(0, 80))) for _ in range(n)]


def test_byte_tokens_equal_the_merges():
    ranks = bb.read_ranks(os.path.join(tokenizer_dir(), bb.RANKS_FILE))
    expected = tiktoken.Encoding("own", pat_str=bb.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, pattern = bb.BytePairEncoder(ranks), regex.compile(bb.SPLIT_PATTERN)
    for text in ODD_TEXTS + random_texts(2_000):
        assert encoder.encode(text, pattern).tolist() == expected.encode_ordinary(text)


def test_byte_tokens_decode_to_the_text(spark):
    path = os.path.join(tokenizer_dir(), bb.RANKS_FILE)
    texts = spark.createDataFrame(list(enumerate([*ODD_TEXTS, None])), "doc_id long, text string")
    ids = texts.select("text", bb.encode(spark, path).alias("ids"))
    for row in ids.select("text", "ids", bb.decode(spark, path).alias("bytes")).collect():
        assert row.bytes == (None if row.text is None else row.text.encode())


def test_digests_of_whole_documents_equal_the_library(spark, write_tables):
    path = os.path.join(tokenizer_dir(), bb.RANKS_FILE)
    library = tiktoken.Encoding(
        "own", pat_str=bb.SPLIT_PATTERN, mergeable_ranks=bb.read_ranks(path), special_tokens={}
    )
    texts = [*ODD_TEXTS, None, ODD_TEXTS[3], "many words " * 20_000]
    rows = [(i % 13, text, "x") for i, text in enumerate(texts)]
    folder = write_tables(documents=(rows, "doc_id long, text string, n_tokens string"))

    def expected(doc_id: int, text: str | None) -> tuple:
        ids = library.encode_ordinary(text or "")
        listed = ",".join(map(str, ids))
        return doc_id, len(ids), sha256(listed.encode()).hexdigest(), sha256((text or "").encode()).hexdigest()

    found = bb.document_token_ids(spark, folder).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert sorted(map(tuple, found.collect())) == sorted(expected(doc_id, text) for doc_id, text, _ in rows)
    assert bb.round_trip(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_word_tokens_equal_the_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir(), tp.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    encoder = tp.WordEncoder(Tokenizer.from_file(os.path.join(tokenizer_dir(), tp.TOKENIZER_FILE)))
    texts = ODD_TEXTS + random_texts(2_000)
    for text, packed in zip(texts, encoder.encode(texts), strict=True):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packed, "<u4").tolist() == expected, text


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_few_sequences_and_no_place_twice(seed):
    rng = random.Random(seed)
    capacity, counts = 256, defaultdict(int)
    for _ in range(3_000):
        counts[min(capacity - 1, int(rng.lognormvariate(3.5, 1)) + 1)] += 1
    places = defaultdict(list)
    ranks = defaultdict(list)
    for p in plan_sequences(dict(counts), capacity):
        ranks[p.length] += range(p.first, p.first + p.count)
        for i in range(p.count):
            places[p.sequence + i].append((p.offset, p.length))
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    least = -(-sum(n * c for n, c in counts.items()) // capacity)
    assert len(places) <= 1.02 * least + 1


def test_documents_are_packed_whole(spark, write_tables):
    rng = random.Random(6)
    texts = [None, "", *ODD_TEXTS, *(" ".join(["word"] * rng.randint(1, 9_000)) for _ in range(60))]
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(0, None, 1), (None, "no id", 1)]
    folder = write_tables(documents=(rows, "doc_id long, text string, piece int"))
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir(), tp.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4_096)):
            part = ids[start : start + 4_096]
            expected.append((doc_id, piece, start, len(part), crc32(part.tobytes())))
    found = tp.packed_sequences(spark, folder).collect()
    assert sorted((tuple(row)[:5] for row in found), key=str) == sorted(expected, key=str)
    ends = defaultdict(int)
    for row in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 4_096


def test_packing_an_empty_table(spark, write_tables):
    folder = write_tables(documents=([], "doc_id long, text string"))
    assert tp.packed_sequences(spark, folder).collect() == []
