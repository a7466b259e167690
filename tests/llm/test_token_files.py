import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridcast.llm import huffman, token_files
from gridcast.llm.huffman import Codec, code_lengths

# Made-up texts with odd white space, marks, special strings and rare scripts.
ODD_TEXTS = ["", None, "  ", "a", "Don't  stop\n\nNOW\t!?", "<|endoftext|> <|startoftext|>x", "é e ́ Å ﬁ", "　\xa0\x1c\x85 x᠎y",
             "İstanbul ΣΣ 가", "12 345,6 ٣", "\x00\r\n", "\U0001f600\U0001f1e9\U0001f1ea'll", "word " * 3000, "x" * 5000]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(texts, path):
    tokenizer = Tokenizer.from_file(path)
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], dtype="<u4").tobytes() for t in texts]


@pytest.mark.parametrize("n", [0, 1, 2, 3, 127, 128, 129, 5000])
def test_packed_numbers_come_back(n):
    rng = np.random.default_rng(n)
    numbers = np.minimum(rng.zipf(1.3, n), 70_000)
    codec = Codec(code_lengths(np.bincount(numbers, minlength=70_001)))
    data, checkpoints = codec.pack(numbers)
    assert (codec.unpack(data, checkpoints, n) == numbers).all()


def test_code_lengths_are_the_best_within_the_limit():
    import heapq
    rng = np.random.default_rng(3)
    for n in (2, 5, 100, 3000):
        counts = rng.integers(100, 1000, n)  # flat enough for the limit not to matter
        lengths = code_lengths(counts).astype(int)
        heap, total = sorted(counts.tolist()), 0
        while len(heap) > 1:  # plain Huffman: the sum of all joined weights is the number of bits
            joined = heapq.heappop(heap) + heapq.heappop(heap)
            total += joined
            heapq.heappush(heap, joined)
        assert (0.5 ** lengths).sum() == 1 and (counts * lengths).sum() == total
    steep = code_lengths(2 ** np.arange(40))  # without a limit the longest code would have 39 bits
    assert steep.max() == 8 and (0.5 ** steep.astype(float)).sum() <= 1


def test_files_hold_the_ids_in_order(spark, tmp_path, tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 700)
    ids = [7 * i % 101 for i in range(len(ODD_TEXTS))]
    rows = [(i, text, "z") for i, text in zip(ids, ODD_TEXTS)] + [(None, "no id", "z"), (5, "twice", "z"), (5, "twice", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    whole = dict(zip(ids, expected(ODD_TEXTS, tokenizer_file)))
    for by_word in (True, False):
        folder = str(tmp_path / str(by_word))
        manifest = token_files.write_token_files(docs, folder, tokenizer_file, by_word=by_word, file_tokens=1500)
        assert manifest.count() > 2
        got = sorted(token_files.read_token_files(manifest, folder).collect(), key=lambda r: r.start)
        assert [r.doc_id for r in got] == [None, *sorted([*ids, 5, 5])]
        start = 0
        for r in got:
            assert r.start == start
            start += len(r.ids) // 4
            if r.doc_id in whole:
                assert r.ids == whole[r.doc_id]


def test_damaged_blocks_are_noticed(spark, tmp_path, tokenizer_file):
    import io
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    manifest = token_files.write_token_files(docs, str(tmp_path / "a"), tokenizer_file)
    data = bytearray((tmp_path / "a" / "files" / manifest.first().file).read_bytes())
    data[-1] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.file_documents(io.BytesIO(data)))


def test_empty_table(spark, tmp_path, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    manifest = token_files.write_token_files(docs, str(tmp_path / "a"), tokenizer_file)
    assert token_files.read_token_files(manifest, str(tmp_path / "a")).count() == 0


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_all_documents(spark, request, folder, tokenizer_file):
    root = request.getfixturevalue(folder)
    docs = sorted(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect(), key=lambda r: r.doc_id)
    got = {r.doc_id: r for r in token_files.document_token_ids(spark, root).collect()}
    start = 0
    for r, ids in zip(docs, expected([r.text for r in docs], tokenizer_file)):
        assert tuple(got.pop(r.doc_id)) == (r.doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert not got
