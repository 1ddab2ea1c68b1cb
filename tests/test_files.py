import hashlib
import os

import pytest

from quarry.sources.files import read_pattern_files, scan_text_lines, scan_whole_files


def write(folder, rel, lines):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(v + "\n" for v in lines).encode("utf-8")
    with open(path, "wb") as fh:
        fh.write(data)
    return data


# File contents made up for the test, with blank lines, control characters and non-ASCII text.
FILES = {
    "a/one.txt": ["first", "", "  blank-ish  ", "tab\there\fform\x0bvt", "ümlaut ß 漢字", "last"],
    "a/b/two.txt": ["x" * 50 + str(i) for i in range(400)],
    "three.txt": [""],
    "dir with space/four+plus.txt": ["p", "q"],
}


@pytest.fixture
def corpus(scratch):
    folder = os.path.join(scratch, "corpus")
    blobs = {rel: write(folder, rel, lines) for rel, lines in FILES.items()}
    return folder, blobs


def expected_lines():
    return sorted((rel, i + 1, v) for rel, lines in FILES.items() for i, v in enumerate(lines))


def test_scan_text_lines_numbers_lines_per_file(spark, corpus):
    folder, _ = corpus
    got = sorted(tuple(r) for r in scan_text_lines(spark, folder).collect())
    assert got == expected_lines()


@pytest.mark.parametrize("max_broadcast_splits", [200_000, 0])
def test_scan_text_lines_across_many_splits(spark, corpus, max_broadcast_splits):
    folder, _ = corpus
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        df = scan_text_lines(spark, folder, max_broadcast_splits=max_broadcast_splits)
        got = sorted(tuple(r) for r in df.collect())
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert got == expected_lines()


def test_scan_whole_files_exact_bytes(spark, corpus):
    folder, blobs = corpus
    got = {r.path: (r.length, bytes(r.content)) for r in scan_whole_files(spark, folder).collect()}
    assert set(got) == set(blobs)
    for rel, data in blobs.items():
        length, content = got[rel]
        assert length == len(data) == len(content)
        assert hashlib.md5(content).hexdigest() == hashlib.md5(data).hexdigest()
        assert content.decode("utf-8").split("\n")[:-1] == FILES[rel]


def test_read_pattern_files_in_order_and_missing_file_fails(spark, scratch):
    one = os.path.join(scratch, "p1.txt")
    two = os.path.join(scratch, "p2.txt")
    write(scratch, "p1.txt", ["[.,]", "the", ""])
    write(scratch, "p2.txt", ["the", "de "])
    assert read_pattern_files(spark, [one, two]) == ["[.,]", "the", "", "de "]
    crlf = os.path.join(scratch, "p3.txt")
    with open(crlf, "wb") as fh:
        fh.write(b"a\r\nb c\r\n\r\nd")
    assert read_pattern_files(spark, [crlf]) == ["a", "b c", "", "d"]
    with pytest.raises(Exception):
        read_pattern_files(spark, [os.path.join(scratch, "missing.txt")])


def test_relative_paths_for_encoded_and_plain_uris(spark):
    from pyspark.sql import functions as F

    from quarry.sources.files import relative_path

    df = spark.createDataFrame(
        [("file:/data/in/a%20b/c+d.txt", "file:/data/in/a b/c+d.txt"), ("hdfs://nn:8020/data/in/x.txt", "hdfs://nn:8020/data/in/x.txt")],
        "encoded string, plain string",
    )
    enc = [r.p for r in df.select(relative_path(F.col("encoded"), "/data/in").alias("p")).collect()]
    plain = [r.p for r in df.select(relative_path(F.col("plain"), "hdfs://nn:8020/data/in/", percent_encoded=False).alias("p")).collect()]
    assert enc[0] == "a b/c+d.txt"
    assert plain[1] == "x.txt"
