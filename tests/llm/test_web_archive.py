import gzip
import hashlib
import os

from gridcast.llm.web_archive import read_archives, write_archives

SCHEMA = "page_id long, url string, html string, key string"


def pages():
    big = "<p>größe</p>" * 50
    data = [(i, f"http://h{i % 5}.example/ä b\n{i}", f"<p>{i}</p>" * (i % 90), "clash") for i in range(400)]
    data += [(1000 + i, "http://x.example", big, None) for i in range(300)]
    data += [(500, None, big, None), (500, None, big, None), (7, "u", None, None), (8, "u", "tiny", None),
             (9, "u", "tiny", None), (None, "u", "no id" * 30, None), (2**60, "u", "far", None)]
    return data


def expected(data):
    firsts, out = {}, []
    for i, _, html, _ in sorted(data, key=lambda r: (r[0] is None, r[0] or 0)):
        body = (html or "").encode()
        digest = hashlib.sha256(body).hexdigest()
        revisit = len(body) >= 100 and digest in firsts
        out.append((i, len(body), digest, "revisit" if revisit else "response", firsts[digest] if revisit else None))
        firsts.setdefault(digest, i)
    return sorted(out, key=str)


def test_round_trip_and_equal_files(spark, tmp_path):
    data, files = pages(), []
    for run, rows in enumerate((data, data[::-1])):
        folder = str(tmp_path / str(run))
        manifest = write_archives(spark.createDataFrame(rows, SCHEMA), folder, file_bytes=4000, shard_bytes=20_000)
        records = read_archives(manifest, folder)
        got = records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
        assert sorted(map(tuple, got), key=str) == expected(data)
        for r in records.filter("record_type = 'response'").collect():
            assert hashlib.sha256(r.payload).hexdigest() == r.payload_digest
        files.append({r.file: r.sha256 for r in manifest.collect()})
        assert not [f for f in os.listdir(folder) if f.endswith(".tmp")]
    assert files[0] == files[1] and len(files[0]) > 3
    name = next(iter(files[0]))
    with gzip.open(f"{tmp_path}/0/{name}") as f:
        assert f.readline() == b"WARC/1.1\r\n"


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "none")
    manifest = write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert manifest.count() == 0 and read_archives(manifest, folder).count() == 0
