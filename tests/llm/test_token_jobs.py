"""Token store and packing against the tokenizers library, id by id."""

import random
import tempfile
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from postmart.llm import grammar, packing, token_store, tokens
from postmart.llm.tokens import ids_crc32, tokenizer_path
from tests.llm.conftest import ODD_ROWS

VOCABULARIES = ("byte_bpe_50k.json", "word_bpe_49k.json")


def _encode(name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


#: Characters that vocabularies and texts split at, or nearly do.
ODD_PIECES = [
    "a", "b", "é", "ß", "×", "÷", "É", "İ", "ñ", "\u0301", "≠", "«", "»", "¿", "ሰላም", "፡", "日", "😀", " ", "  ", "\n", "\n\n", "\t", "\r\n",
    "\xa0", "\u2009", "\u3000", "\x85", "\x1c", "\x00", ",", ".", "!", "<", "-", "_", "'", "'s", "'t", "1", "23", "don't", "word", "Word", "<|endoftext|>",
]


@pytest.mark.parametrize("segment", [1 << 20, 3000])
def test_cached_encoding_equals_the_library(monkeypatch, segment):
    monkeypatch.setattr(tokens, "SEGMENT_BYTES", segment)
    rng = random.Random(3)
    texts = ["".join(rng.choices(ODD_PIECES, k=rng.randrange(15))) for _ in range(8000)]
    texts += [text for _, text, _ in ODD_ROWS] + ["x" * 10_000 + " y"]
    for name in VOCABULARIES:
        encoder = tokens.PartEncoder(tokenizer_path(name))
        for part in (texts[:4000], texts[4000:], texts[:100]):
            got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(part, pa.string()))]
            assert got == _encode(name, part)


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(5)
    ids = rng.choice([3, 4, 5, 6, 900], p=[0.4, 0.3, 0.1, 0.1, 0.1], size=20_000).astype(np.uint32)
    ids[::500] = 1000
    packed = grammar.compress(ids, barrier=1000)
    assert len(packed.symbols) < len(ids) / 2
    assert np.array_equal(grammar.expand(packed.symbols, packed), ids)
    for start, stop in [(0, 1), (17, 18), (499, 1502), (0, 20_000), (19_999, 20_000), (5, 5)]:
        assert np.array_equal(grammar.expand_range(packed, start, stop), ids[start:stop])
    assert len(grammar.compress(ids[:0], barrier=1000).symbols) == 0


def test_copies_of_one_text_shrink_to_a_few_symbols():
    copy = np.random.default_rng(1).integers(0, 40_000, 700).astype(np.uint32)
    for ids in (np.tile(copy, 200), np.full(100_000, 7, np.uint32)):
        found = grammar.compress(ids, 50_000)
        assert len(found.symbols) < 100
        assert (grammar.expand(found.symbols, found) == ids).all()


def test_store_returns_every_document_in_order(spark, odd, empty):
    path = tempfile.mkdtemp(prefix="tokens-") + "/store"
    token_store.write_store(odd, tokenizer_path(VOCABULARIES[0]), path)
    got = sorted((tuple(r) for r in token_store.read_store(spark, path).collect()), key=lambda r: r[1])
    ordered = sorted(ODD_ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    start, want = 0, []
    for (doc_id, _, _), ids in zip(ordered, _encode(VOCABULARIES[0], [text for _, text, _ in ordered]), strict=True):
        want.append((doc_id, start, len(ids) + 1, ids_crc32(np.array([*ids, 2], "<u4").tobytes())))
        start += len(ids) + 1
    assert got == want
    block = spark.read.parquet(path).first().asDict()
    first = token_store.read_tokens(block, 0).tolist()
    assert first == [*_encode(VOCABULARIES[0], [next(t for d, t, _ in ordered if d == block["doc_ids"][0])])[0], 2]
    token_store.write_store(empty, tokenizer_path(VOCABULARIES[0]), path + "-empty")
    assert token_store.read_store(spark, path + "-empty").count() == 0


def test_packing_places_every_id_once_without_padding(odd, empty):
    pieces = packing.pack_documents(odd, tokenizer_path(VOCABULARIES[1])).collect()
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for placed in sequences.values():
        ends = 0
        for offset, length in sorted(placed):
            assert offset == ends
            ends += length
        assert ends <= 4096 and ends & (ends - 1) == 0
    encoded = _encode(VOCABULARIES[1], [text for _, text, _ in ODD_ROWS])
    assert sum(piece.length for piece in pieces) == sum(len(ids) + 1 for ids in encoded)
    long = np.array([*next(ids for ids, row in zip(encoded, ODD_ROWS, strict=True) if row[0] == 10), 2], "<u4")
    mine = sorted((p for p in pieces if p.doc_id == 10), key=lambda p: p.start)
    assert [p.start for p in mine] == [0, *np.cumsum([p.length for p in mine])[:-1]]
    assert all(p.ids_crc32 == ids_crc32(long[p.start : p.start + p.length].tobytes()) for p in mine)
    assert packing.pack_documents(empty, tokenizer_path(VOCABULARIES[1])).count() == 0
