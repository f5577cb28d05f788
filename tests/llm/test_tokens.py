import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cardrisk.llm.packing import pack_documents, plan_lengths
from cardrisk.llm.records import read_shard, read_token_records, write_token_records
from cardrisk.llm.token_counts import section_token_counts
from cardrisk.llm.tokens import TextEncoder, text_encoder, tokenizer_path
from tests.llm.rows import frame, mixed_texts, prose


def encoded(docs, name, end):
    t = Tokenizer.from_file(tokenizer_path(name))
    return {r.doc_id: [*t.encode(r.text or "", add_special_tokens=False).ids, *end] for r in docs.collect()}


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_records_hold_every_token_in_order(spark, tmp_path):
    docs = frame(spark, mixed_texts())
    manifest = write_token_records(docs, tokenizer_path("word_bpe_49k.json"), 1, str(tmp_path))
    want, start = {}, 0
    for i, ids in sorted(encoded(docs, "word_bpe_49k.json", [1]).items()):
        want[i] = (start, len(ids), crc(ids))
        start += len(ids)
    got = read_token_records(spark, manifest).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in got} == want and len(got) == len(want)

    path = max(manifest.collect(), key=lambda r: r.records).path
    in_order = list(read_shard(path))
    shuffled = list(read_shard(path, range(len(in_order) - 1, -1, -1)))
    assert [i for i, _ in shuffled] == [i for i, _ in in_order][::-1]
    data = bytearray(open(path, "rb").read())
    data[20] ^= 1  # a damaged byte, made for the test
    bad = os.path.join(tmp_path, "bad.rec")
    open(bad, "wb").write(data)
    open(bad[:-4] + ".idx", "wb").write(open(path[:-4] + ".idx", "rb").read())
    with pytest.raises(ValueError):
        list(read_shard(bad))


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packing_holds_every_token_once(spark, capacity):
    docs = frame(spark, mixed_texts())
    ids = encoded(docs, "byte_bpe_50k.json", [0])
    rows = pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), capacity).collect()
    pieces, sequences = {}, {}
    for r in rows:
        assert r.ids_crc32 == crc(ids[r.doc_id][r.start:r.start + r.length])
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, found in pieces.items():
        found.sort()
        assert [p for p, _, _ in found] == list(range(len(found)))
        assert [s for _, s, _ in found] == [sum(n for _, _, n in found[:k]) for k in range(len(found))]
        assert sum(n for _, _, n in found) == len(ids[i]) and all(n == capacity for _, _, n in found[1:])
    assert set(pieces) == set(ids)
    for found in sequences.values():
        found.sort()
        assert [o for o, _ in found] == [sum(n for _, n in found[:k]) for k in range(len(found))]
        assert sum(n for _, n in found) <= capacity
    assert len(sequences) <= 1.05 * sum(map(len, ids.values())) / capacity + 1


def test_plan_places_every_piece_once():
    draw = np.random.default_rng(5)
    for _ in range(200):
        counts = {int(n): int(c) for n, c in zip(draw.integers(1, 101, 12), draw.integers(1, 50, 12))}
        ranks, room = {n: [] for n in counts}, {}
        for length, first, n, sequence, offset in plan_lengths(counts, 100):
            ranks[length] += range(first, first + n)
            for k in range(n):
                room.setdefault(sequence + k, []).append((offset, length))
        assert all(sorted(ranks[n]) == list(range(c)) for n, c in counts.items())
        for spans in room.values():
            spans.sort()
            assert all(o == sum(n for _, n in spans[:k]) for k, (o, _) in enumerate(spans)) and sum(n for _, n in spans) <= 100


@pytest.mark.parametrize("rule", ["first", "last", "most"])
def test_line_tokens_add_up(spark, rule):
    docs = frame(spark, ["one line\nand two\n\n\n three\n", *mixed_texts()])
    t = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    got = {}
    for r in section_token_counts(docs, tokenizer_path("byte_bpe_50k.json"), rule=rule).collect():
        got.setdefault(r.doc_id, []).append((r.section, r.start, r.n_chars, r.n_tokens))
    for r in docs.collect():
        text = r.text or ""
        lines = text.splitlines(keepends=True) if text.isascii() and not set(text) & set("\r\x0b\f") else None
        spans = [(a, max(b, a + 1)) for a, b in t.encode(text, add_special_tokens=False).offsets]
        found = sorted(got[r.doc_id])
        assert sum(n for *_, n in found) == len(spans) and "".join(text[s:s + n] for _, s, n, _ in found) == text
        if lines:
            assert [text[s:s + n] for _, s, n, _ in found] == lines
        if rule == "first":
            assert [sum(s <= a < s + max(n, 1) for a, _ in spans) for _, s, n, _ in found] == [n for *_, n in found]


def test_empty_tables(spark, tmp_path):
    none = frame(spark, ["x"]).where("doc_id < 0")
    assert read_token_records(spark, write_token_records(none, tokenizer_path("word_bpe_49k.json"), 1)).count() == 0
    assert pack_documents(none, tokenizer_path("byte_bpe_50k.json")).count() == 0
    assert section_token_counts(none, tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_ranking_in_more_parts_packs_as_tightly(spark, monkeypatch):
    docs = frame(spark, mixed_texts() * 3)
    pack = lambda: pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), 64).selectExpr("count(distinct sequence_id)", "count(*)").head()
    few = pack()
    monkeypatch.setattr("cardrisk.llm.packing.PART_ROWS", 5)
    assert pack() == few


def test_special_names_count_as_in_a_plain_call():
    t = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y  z"] * 2
    ids, bounds = text_encoder(tokenizer_path("byte_bpe_50k.json")).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [t.encode(x, add_special_tokens=False).ids for x in texts]


def test_a_full_memory_of_pieces_starts_anew():
    t = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    encoder = TextEncoder(tokenizer_path("word_bpe_49k.json"), remember=200)
    for seed in range(12):
        texts = [prose(seed, 60), prose(seed % 3, 60)]
        ids, bounds = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [t.encode(x, add_special_tokens=False).ids for x in texts]
