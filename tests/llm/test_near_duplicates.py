"""SimHash groups against comparing every pair."""

import random

import numpy as np
import xxhash

from loanbook.llm import simhash


def test_fingerprint_by_its_definition():
    for text in ("A b C d E f", "one two", "a  b\tc\nd e a b c d", "é b c d e"):
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 4) == want
    assert simhash.fingerprint(" \n", 4) == simhash.fingerprint(None, 4) == 0


def groups(codes, distance):
    parent = list(range(len(codes)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= distance:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return [root(i) for i in range(len(codes))]


def test_links_join_what_all_pairs_join(spark):
    rng = random.Random(5)
    codes = {0, 2**64 - 1}
    for _ in range(12):  # chains of fingerprints that drift apart, one of them long
        code = rng.getrandbits(64)
        for _ in range(rng.choice([3, 60])):
            codes.add(code)
            for _ in range(rng.choice([1, 4, 5])):
                code ^= 1 << rng.randrange(64)
    codes = sorted(codes)
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(c, i) for i, c in enumerate(signed)], "code long, id long")
    want = groups(codes, 4)
    for part_rows in (30_000, 20):  # the second cuts the files of common bits into parts
        links = simhash.link_codes(frame, 4, part_rows)
        found = {r.node: r.component for r in simhash.components(links).collect()}
        assert [found.get(i, i) for i in range(len(codes))] == want


def test_odd_documents(spark, odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    found = {r.doc_id: r.component_id for r in rows if r.doc_id}
    assert found[1] == found[2] == 1 and found[3] == found[4] == found[5] == 3
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0
