import os
import random

import pytest
import tiktoken

from barlake.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_pairs.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def expected(ranks, texts):
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    return [",".join(map(str, library.encode_ordinary(t))) for t in texts]


def test_same_ids_as_the_library_and_exact_round_trip(ranks):
    rng = random.Random(8)
    texts = ["", " ", "\n\n  x\t", "<|endoftext|>", "don't we'll", "a" * 30_000, "\x00\x1c\x85 　 x", "🙂👩‍👩‍👧 ½²Ⅷ", "é"]
    for letters in ("ab", "the in or\n", "0123", "éèñ日本語العر ", "=-*#", "'stre "):
        texts += ["".join(rng.choice(letters) for _ in range(rng.choice([3, 10, 40, 900]))) for _ in range(200)]
    codec = byte_pairs.BytePairCodec(ranks)
    encoded = codec.encode(texts)
    assert encoded == expected(ranks, texts)
    assert codec.decode(encoded) == [t.encode() for t in texts]


def test_memory_of_words_is_bounded(ranks, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_WORDS", 5)
    codec = byte_pairs.BytePairCodec(ranks)
    texts = [f"zq{i}x yw{i}v" for i in range(6)]
    assert [codec.encode([t])[0] for t in texts] == expected(ranks, texts)


def test_documents_with_odd_rows(spark, ranks):
    rows = [(1, None, 0), (2, "", 0), (3, "ünder the", 0), (3, "ünder the", 0), (None, "x", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = byte_pairs.encode_documents(documents, ranks).collect()
    assert sorted((str(r.doc), r.ids, bytes(r.decoded).decode(), r.n_tokens) for r in got) == sorted(
        (str(d), ids, t or "", len(ids.split(",")) if ids else 0) for (d, t, _), ids in zip(rows, expected(ranks, [r[1] or "" for r in rows])))
    assert byte_pairs.encode_documents(documents.limit(0), ranks).count() == 0


def test_many_long_words_without_spaces(ranks):
    rng = random.Random(9)
    texts = [" ".join("".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(40)) for _ in range(50)) for _ in range(20)]
    assert byte_pairs.BytePairCodec(ranks).encode(texts) == expected(ranks, texts)
