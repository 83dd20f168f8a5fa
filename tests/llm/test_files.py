"""Token files and WARC archives give back what was written."""

import hashlib
import zlib
from array import array

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanbook.llm import range_coder, token_files, warc
from loanbook.sources.store import new_table_root


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 999), max_size=400), st.integers(1, 40))
def test_range_coder_round_trip(ids, times):
    ids = np.array(ids * times, np.uint32)
    data = range_coder.encode(ids, 1000)
    assert (range_coder.decode(data) == ids).all()


def test_range_coder_notices_damage_and_compresses():
    ids = np.random.default_rng(1).zipf(1.4, 200_000) % 5000
    data = bytearray(range_coder.encode(ids, 5000))
    assert len(data) < len(zlib.compress(ids.astype("<u2").tobytes()))
    data[len(data) // 2] ^= 16
    with pytest.raises(ValueError):
        range_coder.decode(bytes(data))


def test_token_files(spark, odd_docs, tokenizer):
    root = new_table_root(spark, "test_tokens")
    manifest = token_files.write_token_files(odd_docs, root, tokenizer, shard_chars=100_000)
    assert manifest.count() > 1
    plain = Tokenizer.from_file(tokenizer)
    want, at = [], 0
    for row in sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0)):
        ids = array("I", [*plain.encode(row.text or "", add_special_tokens=False).ids, 1])
        want.append((row.doc_id, len(ids), zlib.crc32(ids.tobytes())))
    got = sorted(token_files.read_token_files(manifest, root).collect(), key=lambda r: r.start)
    for row in got:
        assert row.start == at
        at += row.n_tokens
    key = lambda r: (r[0] is not None, *map(int, (r[0] or 0, *r[1:])))
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in got), key=key) == sorted(want, key=key)
    empty = token_files.write_token_files(odd_docs.limit(0), new_table_root(spark, "test_tokens"), tokenizer)
    assert token_files.read_token_files(empty, root).count() == 0


def test_archives(spark):
    # Made-up pages: repeated payloads, a repeated row, NULLs and odd addresses.
    pages = [(5, "http://a b", "<p>é</p>"), (3, "http://c", "<p>é</p>"), (3, "http://c", "<p>é</p>"), (4, None, None), (6, "", ""), (None, "u", "<p>é</p>"), (7, "u", "z" * 99_999)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = []
    for _ in range(2):
        root = new_table_root(spark, "test_warc")
        manifest = warc.write_warc(frame, root, file_bytes=600)
        names = sorted(r.name for r in manifest.collect())
        files.append({n: hashlib.sha1(warc.open_file(root, n).read()).hexdigest() for n in names})
    assert files[0] == files[1] and len(files[0]) > 1
    got = sorted(warc.read_warc(manifest, root).collect(), key=lambda r: (r.page_id or 0, r.record_type))
    assert [(r.page_id, r.record_type, r.refers_to, r.html) for r in got] == [
        (None, "response", None, "<p>é</p>"),
        (3, "response", None, "<p>é</p>"),
        (3, "revisit", 3, None),
        (4, "response", None, ""),
        (5, "revisit", 3, None),
        (6, "revisit", 4, None),
        (7, "response", None, "z" * 99_999),
    ]
    assert {r.payload_digest for r in got if r.payload_bytes == 9} == {warc.digest("<p>é</p>".encode())}
    none = warc.write_warc(frame.limit(0), new_table_root(spark, "test_warc"))
    assert warc.read_warc(none, root).count() == 0
