"""Round trips through archives, token files and packed sequences, on rows made up here."""

import hashlib
import io
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import zstandard
from tokenizers import Tokenizer

from shockwatch.llm import packing, token_files, warc
from shockwatch.llm.queries import tokenizer_path
from shockwatch.llm.tokens import TextEncoder

TEXTS = [None, "", " ", "a  b", "it's a \n b\t c", "x " * 3000, "naïve Straße, 漢字 12 3.4!", "<|endoftext|> a", " lead", "trail ",
         "a  b", "\n\n", "word, word. Word;", "don't 'll", "ab" * 4000]


def ids_of(text):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def docs(spark):
    rows = [(i * 3, t, "clash") for i, t in enumerate(TEXTS * 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, task string").repartition(3), rows


def test_text_encoder_equals_the_tokenizer():
    encoder, rng = TextEncoder(tokenizer_path()), random.Random(1)
    pieces = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "\u00a0", "\u2003", "\x85", "\x1c", "a", "word", " word", "é", " É", "×", "'", "'s",
              "'re", ",", ".", "...", "(", '"', "12", "٣", " 7", "漢字", "🙂", "Ġ", "_", "-", "\u0301", "ª", "<|endoftext|>"]
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(5000)]
    plain = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in encoder.encode(texts)] == [[*p.ids, 0] for p in plain]


def test_token_files_give_back_every_document(spark):
    frame, rows = docs(spark)
    expected, start = [], 0
    for doc, text, _ in rows:
        ids = ids_of(text)
        expected.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.round_trip(frame, tokenizer_path()).collect())) == expected
    assert token_files.round_trip(frame.limit(0), tokenizer_path()).count() == 0


def test_token_file_random_access(tmp_path):
    path, data = str(tmp_path / "x.arrows"), np.arange(1000) % 700
    with open(path, "wb") as out:
        writer = token_files.TokenFileWriter(out, 50_000, sequence=16, per_batch=4)
        for part in np.split(data, [3, 200, 201, 777]):
            writer.add(part)
        writer.finish()
    file = token_files.TokenFile(path)
    for n in (0, 5, 61, 62, 3):
        ids, mask = file[n]
        assert ids[mask].tolist() == data[n * 16: n * 16 + 16].tolist()
    assert file.ids(50, 700).tolist() == data[50:750].tolist()


def test_packed_pieces_cover_every_document_once(spark):
    frame, rows = docs(spark)
    pieces = packing.pack_documents(frame, tokenizer_path(), capacity=64, pool=4).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append((p["start"], np.frombuffer(p["ids"], "<u4").tolist()))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    assert {d: [i for _, part in sorted(parts) for i in part] for d, parts in by_doc.items()} == {
        doc: ids_of(text) for doc, text, _ in rows}
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64


def test_fullest_window_is_the_best_one():
    rng = np.random.default_rng(5)
    for _ in range(60):
        lengths = rng.integers(1, 40, 9).tolist()
        sums = {max(lengths)}
        rest = sorted(lengths)[:-1]
        for n in rest:
            sums |= {s + n for s in sums if s + n <= 60}
        chosen = packing.fullest({n: lengths.count(n) for n in lengths}, 60)
        assert all(lengths.count(n) >= c for n, c in chosen.items())
        assert sum(n * c for n, c in chosen.items()) == max(sums)


def test_archives_give_back_every_page(spark, tmp_path):
    same = "<p>é</p>" * 40
    rows = [(5, "http://a.example/x y", same), (2, None, same), (9, "http://a.example/", same), (1, "u", None), (3, "u", ""),
            (4, "u", "short"), (6, "u", "short"), (7, "u\n", "z" * 300_000), (None, "u", "lost")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")
    index = warc.write_archives(pages, str(tmp_path), frame_bytes=2000)
    found = {r["page_id"]: r for r in warc.read_archives(index).collect()}
    assert len(found) == len(rows)
    assert {r["page_id"]: r for r in warc.read_archives(index, at_once=1).collect()} == found
    for page, _, html in rows:
        data = (html or "").encode()
        kind, other = ("revisit", 2) if html == same and page != 2 else ("response", None)
        r = found[page]
        assert (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) == (
            len(data), hashlib.sha256(data).hexdigest(), kind, other)
        assert bytes(r["payload"]) == (data if kind == "response" else b"")
    for name in os.listdir(tmp_path):
        packed = (tmp_path / name).read_bytes()
        frames = warc.seek_table(io.BytesIO(packed))
        plain = zstandard.ZstdDecompressor().stream_reader(packed, read_across_frames=True).read()
        assert len(plain) == sum(n for _, _, n in frames) and plain.startswith(b"WARC/1.1")
    assert warc.archive_pages(pages.limit(0)).count() == 0
