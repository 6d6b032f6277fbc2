"""Packing and token files: exact round trips of every token id."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cellstream.llm.packing import pack, piece_lengths
from cellstream.llm.token_files import canonical_codes, code_lengths, decode, encode, read_token_files, write_token_files
from cellstream.llm.word_ids import TextIds
from cellstream.session import new_work_dir

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Made-up texts with everything that splits words in unusual places.
TEXTS = ["", None, " ", "I'll go. DON'T!", "a\n\n b\t c  d", "<|endoftext|> x", "ΣΑΣ İı ﬁ é", "中文 　 12,5 ½ x\x85y",
         "word " * 3000, "same", "same", "a<|endoftext|>b"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_cached_ids_equal_those_of_the_whole_text(name):
    whole, cached = Tokenizer.from_file(vocabulary(name)), TextIds(vocabulary(name), most=50)
    letters, rng = "abZ  \n\t'sdllé ÉßΣσ́٣²1.,!#<|>_\x1c\x85\xa0 中😀ªµ×\r", random.Random(3)
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(cached(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def documents(spark):
    rows = [(i if i != 3 else None, t, 7) for i, t in enumerate(TEXTS)] + [(9, "same", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int")  # length is also a name in the result


def test_pieces_cover_every_document_once(spark):
    assert piece_lengths(11, 4) == [4, 4, 2, 1]
    encode_text = TextIds(vocabulary(VOCABULARIES[0]))
    found = pack(documents(spark), vocabulary(VOCABULARIES[0]), end_id=1, longest=64).toPandas()
    assert found["sequence_id"].is_unique and set(found["length"]) <= {1, 2, 4, 8, 16, 32, 64}
    for doc_id, text, _ in documents(spark).collect():
        ids = encode_text(text) + b"\1\0\0\0"
        own = found[found["doc_id"].isna() if doc_id is None else found["doc_id"] == doc_id].sort_values("start")
        times = 2 if doc_id == 9 else 1
        assert b"".join(bytes(x) for x in own["ids"][::times]) == ids and len(own) % times == 0
    assert pack(documents(spark).limit(0), vocabulary(VOCABULARIES[0]), 1).count() == 0


def test_token_files_return_all_ids_in_order(spark):
    encode_text = TextIds(vocabulary(VOCABULARIES[1]))
    folder = new_work_dir(spark, "files")
    write_token_files(documents(spark), folder, vocabulary(VOCABULARIES[1]), end_id=2)
    rows = read_token_files(spark, folder).orderBy("start").collect()
    known = {i: encode_text(t) + b"\2\0\0\0" for i, t, _ in documents(spark).collect()}
    ends = 0
    for row in rows:
        assert bytes(row["ids"]) == known[row["doc_id"]] and row["start"] == ends
        ends += row["n_tokens"]
    assert [r["doc_id"] for r in rows] == [None, 0, 1, 2, 4, 5, 6, 7, 8, 9, 9, 10, 11]
    folder = new_work_dir(spark, "none")
    write_token_files(documents(spark).limit(0), folder, vocabulary(VOCABULARIES[1]), end_id=2)
    assert read_token_files(spark, folder).count() == 0


@pytest.mark.parametrize("used", [1, 2, 3, 700])
def test_huffman_codes_round_trip(used):
    rng = np.random.default_rng(used)
    counts = np.zeros(1000, np.int64)
    counts[rng.permutation(1000)[:used]] = 2.0 ** rng.uniform(0, 45, used)  # lengths reach the limit
    lengths = code_lengths(counts)
    assert (lengths > 0).sum() == used and lengths.max() <= 20 and (0.5 ** lengths[lengths > 0]).sum() <= 1
    codes, table, widths = canonical_codes(lengths)
    ids, sizes = rng.choice(np.flatnonzero(counts), 5000), np.array([1, 3999, 1000])
    data, doc_bytes, at, marked = encode(ids, sizes, codes, lengths)
    starts = (at + np.repeat(8 * (np.cumsum(doc_bytes) - doc_bytes), sizes))[marked]
    ends = np.append(np.flatnonzero(marked)[1:], 5000)
    assert (decode(data, starts, ends - np.flatnonzero(marked), table, widths) == ids).all()
