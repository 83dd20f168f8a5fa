"""Token alignment against a plain comparison of every two tokens' byte ranges."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.llm import alignment, tokens


@pytest.fixture(scope="module")
def files():
    return tokens.tokenizer_path("byte_bpe_50k.json"), tokens.tokenizer_path("piece_bpe_32k.model")


def plain(text, files):
    """(a ids, b ids, overlapping positions, groups of ids) by comparing all byte ranges."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    whole = f" {text or ''}".encode()
    found = a.encode(whole.decode(), add_special_tokens=False)
    a_ids, b_ids = found.ids, b.encode(text or "")
    pieces = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in zip(b_ids, map(b.id_to_piece, b_ids))]
    if not text or b"".join(pieces) != whole:
        return [], [], [], ""
    # A byte-level vocabulary spells every byte as one letter.
    ranges = []
    for sizes in ([len(t) for t in found.tokens], [len(p) for p in pieces]):
        ends = np.cumsum(sizes).tolist()
        assert ends[-1] == len(whole)
        ranges.append(list(zip([0, *ends], ends)))
    links = [(i, j) for i, (s, e) in enumerate(ranges[0]) for j, (t, f) in enumerate(ranges[1]) if s < f and t < e]
    cuts = sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]})
    groups = []
    for start, end in zip([0, *cuts], cuts):
        sides = ([str(i) for i, (s, e) in zip(ids, own) if start <= s and e <= end] for ids, own in zip((a_ids, b_ids), ranges))
        groups.append("|".join(map(",".join, sides)))
    return a_ids, b_ids, links, ";".join(groups)


TEXTS = [
    None, "", " ", "Hello world", "Hello world", "Ünïcödé naïve — ＡＢＣ 🙂🙂 日本語テキスト", "tabs\tand\nlines\r\n\x00", "<|endoftext|> <s> </s> <unk>",
    "a literal \u2581 is lost", "antidisestablishmentarianism 1234567890 " * 3, "zzzzzzzzzzzzzzzzzzzzzzzzz", "\u00a0\u200b\ufeff e\u0301",
    "spaces  and\n breaks \n mixed\t\t up \u3000 \x1c  \x85 so", "   ends with some \n ", "it's  IT'S 1  2",
]


def test_every_document_against_plain_ranges(spark, files):
    docs = spark.createDataFrame([(i, t, 1, "k") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int, pairs string")
    expected = [plain(t, files) for t in TEXTS]
    assert sum(not a for a, *_ in expected) == 3
    held = Counter(p for a, b, links, _ in expected for p in {(a[i], b[j]) for i, j in links})
    most = {}
    for (i, _), n in held.items():
        most[i] = max(n, most.get(i, 0))
    for common in (1 << 18, 4, 0):  # all pairs at every worker, a few, none
        for r in alignment.compared(docs, *files, common_pairs=common).collect():
            a, b, links, groups = expected[r.doc_id]
            own = [(a[i], b[j]) for i, j in links]
            assert (r.n_a, r.n_b, r.n_links, r.n_groups) == (len(a), len(b), len(links), groups.count("|") if groups else 0)
            assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if a else "")
            assert (r.count_sum, r.n_best) == (sum(held[p] for p in own), sum(held[p] == most[p[0]] for p in own))
    for r in alignment.aligned(docs, *files).collect():
        a, b, links, groups = expected[r.doc_id]
        assert (r.a_ids, r.b_ids, [(x.a, x.b) for x in r.overlaps]) == (a, b, links)
        sides = [[s.split(",") for s in g.split("|")] for g in groups.split(";")] if groups else []
        assert len(r.shared) == sum(len(x) * len(y) for x, y in sides) and {(x.a, x.b) for x in r.shared} >= set(links)


def test_odd_documents(odd_docs, files):
    found = alignment.compared(odd_docs, *files)
    assert found.count() == odd_docs.count() and found.where("n_a > 0").count() == odd_docs.where("text <> ''").count()
    assert found.where("doc_id = 2").distinct().count() == 1 and found.where(F.col("n_shared") < F.col("n_links")).isEmpty()
    assert alignment.compared(odd_docs.limit(0), *files).count() == 0


def test_product_of_sparse_matrices():
    rng = np.random.default_rng(1)
    a, b = rng.random((30, 20)) < 0.2, rng.random((20, 40)) < 0.2
    left, right = (alignment.Csr(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1], m.shape[1]) for m in (a, b))
    made = np.zeros((30, 40), int)
    rows, columns, values = alignment.product(left, right)
    made[rows, columns] = values
    assert (made == a.astype(int) @ b.astype(int)).all() and (values > 0).all()
    assert (right.transposed.columns == np.nonzero(b.T)[1]).all()
