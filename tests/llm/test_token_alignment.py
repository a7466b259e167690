import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcast.llm import token_alignment
from gridcast.llm.sparse_rows import SparseRows, multiply, product_sizes

# Made-up texts with odd white space, marks, special strings and rare scripts.
ODD_TEXTS = ["", None, " ", "a", "Don't  stop\n\nNOW\t!?  ", "<|endoftext|> <s> <unk> <0x41>", "é e ́ Å ﬁ", "　\xa0\x1c\x85 x",
             "unbelievable tokenization of antidisestablishmentarianism", "12 345,6 ٣", "\x00\r\n", "\U0001f600 家 가'll",
             "▁ x", "word " * 300, "the cat", "the cat", "zzzzqqqqzzzz" * 40]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_force(texts, files):
    """Rows of the alignment from the definitions, token by token."""
    a_model, b_model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    values = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    found = []
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        a_bytes = [bytes(values[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_model.id_to_piece(i)[3:-1], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
                   for i in b]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append(None)
            continue
        a_ends, b_ends = (np.cumsum([len(t) for t in tokens]).tolist() for tokens in (a_bytes, b_bytes))
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                 if max(a_ends[i] - len(a_bytes[i]), b_ends[j] - len(b_bytes[j])) < min(a_ends[i], b_ends[j])]
        groups, last = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            sides = [[str(i) for i, e in zip(ids, ends) if last < e <= end] for ids, ends in ((a, a_ends), (b, b_ends))]
            groups.append("|".join(map(",".join, sides)))
            last = end
        found.append((len(a), len(b), groups, links))
    documents = Counter(pair for f in found if f for pair in set(f[3]))
    highest = {}
    for (a, _), n in documents.items():
        highest[a] = max(n, highest.get(a, 0))
    return [(0, 0, 0, 0, 0, 0, "") if f is None else
            (f[0], f[1], len(f[2]), len(f[3]), sum(documents[p] == highest[p[0]] for p in f[3]), sum(documents[p] for p in f[3]),
             hashlib.sha256(";".join(f[2]).encode()).hexdigest()) for f in found]


def test_rows_equal_brute_force(spark, tmp_path, files, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 500)
    monkeypatch.setattr(token_alignment, "ALIGNED_BYTES", 200)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, n_a int").repartition(2)
    got = token_alignment.aligned_documents(docs, *files, str(tmp_path / "a")).collect()
    assert [tuple(r)[1:8] for r in sorted(got)] == brute_force(ODD_TEXTS, files)
    assert all(r.n_group_links >= r.n_links for r in got)


def test_empty_table_and_rows_without_ids(spark, tmp_path, files):
    schema = "doc_id long, text string"
    assert token_alignment.aligned_documents(spark.createDataFrame([], schema), *files, str(tmp_path / "a")).count() == 0
    docs = spark.createDataFrame([(None, "one two"), (None, None), (1, "one two"), (1, "one two")], schema).coalesce(1)
    rows = token_alignment.aligned_documents(docs, *files, str(tmp_path / "b")).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in rows) == [(0, 0, 0), (0, 2, 6), (1, 2, 6), (1, 2, 6)]


def test_products_equal_dense_ones():
    rng = np.random.default_rng(2)
    left, right = rng.random((30, 20)) < 0.2, rng.random((20, 25)) < 0.3

    def sparse(m):
        return SparseRows(np.concatenate(([0], np.cumsum(m.sum(axis=1)))), np.nonzero(m)[1], m.shape[1])

    rows, columns, values = multiply(sparse(left), sparse(right))
    dense = np.zeros((30, 25), dtype=int)
    dense[rows, columns] = values
    expected = left.astype(int) @ right.astype(int)
    assert (dense == expected).all() and (values > 0).all()
    assert (product_sizes(sparse(left), sparse(right)) == expected.sum(axis=1)).all()
    back = sparse(right).transposed()
    assert (back.columns == sparse(right.T).columns).all() and (back.offsets == sparse(right.T).offsets).all()


def test_links_cover_every_byte_once(spark, files):
    text = "unbelievable tokenization, naïve"
    docs = spark.createDataFrame([(7, text), (8, None)], "doc_id long, text string").coalesce(1)
    rows = {r.doc_id: r.links for r in token_alignment.token_links(docs, *files).collect()}
    assert rows[8] == [] and sum(link.bytes for link in rows[7]) == len(f" {text}".encode())
    assert rows[7][0].a_token == rows[7][0].b_token == 0


def test_groups_link_all_their_tokens(files):
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        pair = token_alignment.TokenizerPair(a.read(), b.read())
    found = token_alignment.align(pair, pair.encode(["unbelievable tokenization", "antidisestablishmentarianism"]))
    expected = [(i, j) for i, g in enumerate(found.a_group) for j, h in enumerate(found.b_group) if g == h]
    assert list(zip(*found.shared_groups())) == expected and found.shared_group_counts().sum() == len(expected)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_all_documents(spark, request, folder, files):
    root = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    got = {r.doc_id: r for r in token_alignment.document_alignment(spark, root).collect()}
    assert len(got) == len(docs)
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    for d in docs[::7]:
        if got[d.doc_id].n_a:
            assert got[d.doc_id].n_a == len(a.encode(f" {d.text}").ids)
    assert sum(r.n_a > 0 for r in got.values()) > len(docs) / 2


def test_few_chunks_share_a_row_group(spark, tmp_path):
    """Readers hold a whole row group, so a task's memory must not grow with the chunks in a file."""
    rows = spark.range(8, numPartitions=1).select(F.transform(F.sequence(F.lit(1), F.lit(1_000_000)), lambda i: F.xxhash64("id", i)))
    rows.toDF("pairs").write.options(**token_alignment.FEW_CHUNKS).parquet(f"{tmp_path}/chunks")
    file, = tmp_path.glob("chunks/*.parquet")
    assert pq.ParquetFile(file).num_row_groups >= 3
