"""Token ids against the tokenizer libraries, and packings against simple bounds."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from metroframe.llm.byte_bpe import SPLIT_PATTERN, encode_documents, read_ranks
from metroframe.llm.packing import pack_documents, plan

ODD = [None, "", " ", "\n\n  x \t\n y  ", "It's THE end... isn't it?!,", "Élève ĳ İstanbul ΑΣ Å é́ x́",
       "<|endoftext|> <|startoftext|>", "日本語 text 123,456 ½ ", "a" * 9_000, "word " * 9_000, "  wide　space\x1c\x85"]


@pytest.fixture(scope="module")
def texts(spark, data_root):
    given = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    return list(enumerate(ODD + given))


def test_byte_ids_equal_the_library_and_decode_to_the_text(make, texts):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in encode_documents(make(texts), with_decoded=True).collect()}
    assert len(got) == len(texts)
    for i, t in texts:
        assert got[i].ids == library.encode_ordinary(t or ""), t
        assert bytes(got[i].decoded) == (t or "").encode()


def test_pieces_hold_the_library_ids_without_gaps(make, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.encode_special_tokens = True
    rows = pack_documents(make(texts), with_ids=True).collect()
    by_doc = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(by_doc.setdefault(r.doc_id, []))
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        by_doc[r.doc_id] += r.ids
    for i, t in texts:
        assert by_doc[i] == library.encode(t or "", add_special_tokens=False).ids + [1], t
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *itertools.accumulate(n for _, n in parts[:-1])]
        assert sum(n for _, n in parts) <= 4096
    assert len(sequences) <= 1.01 * sum(r.length for r in rows) / 4096 + 1


def least_sequences(lengths, capacity):
    """Fewest sequences, by trying everything."""
    best = len(lengths)

    def put(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(lengths):
            best = len(rooms)
            return
        for j in range(len(rooms)):
            if rooms[j] >= lengths[k] and rooms[j] not in rooms[:j]:
                put(k + 1, [*rooms[:j], rooms[j] - lengths[k], *rooms[j + 1:]])
        put(k + 1, [*rooms, capacity - lengths[k]])

    put(0, [])
    return best


def test_plan_is_near_the_best_packing():
    rng = random.Random(4)
    extra = 0
    for _ in range(150):
        lengths = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 9))), reverse=True)
        groups = plan({n: lengths.count(n) for n in lengths}, 20)
        held = sorted((n for count, items in groups for n, each in items for _ in range(count * each)), reverse=True)
        assert held == lengths
        assert all(sum(n * each for n, each in items) <= 20 for _, items in groups)
        extra += sum(count for count, _ in groups) - least_sequences(lengths, 20)
    assert extra <= 3


def test_empty_tables(make):
    assert pack_documents(make([])).collect() == []
    assert encode_documents(make([])).collect() == []
