"""Single finds against plain regular expressions, and weak parts only in company."""

import hashlib
import os
import re

import pytest

from tidewater.llm.credentials import find_credentials, run_credentials

PATTERNS = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def expected(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, (p, g, n)) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text or "", re.ASCII) if len(m.group(g)) >= n]
    joined = ",".join(f"{k}:{s}:{e}" for s, _, k, e in sorted(found))
    return (*(sum(f[2] == k for f in found) for k in PATTERNS), hashlib.sha256(joined.encode()).hexdigest())


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_single_finds_of_whole_tables(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in run_credentials(spark, folder).collect()}
    assert got == {i: expected(t) for i, t in texts.items()}


def test_difficult_texts(spark):
    # Credentials here are made up for the test.
    texts = ["token=secret: \"abcdefghijklmnop\"", "éé😀 password = 'hunter2hunter2' AKIAABCDEFGHIJKLMN", None, "", "TOKEN:" * 5,
             "api_key=0123456789abcdef0123 " * 300, "AKIA" + "A" * 13, "password=short", "x" * 100_000 + " secret=aaaaaaaaaaaa"]
    rows = spark.createDataFrame([(t, "c", 1) for t in texts], "text string, credentials string, row int")
    for r in find_credentials(rows).collect():
        strong = ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.credentials if s.kind in PATTERNS)
        assert hashlib.sha256(strong.encode()).hexdigest() == expected(r.text)[3]
    assert find_credentials(rows.limit(0)).collect() == []


def test_weak_parts_need_complementary_ones_in_scope(spark):
    # Credentials here are made up for the test.
    login, secret, url, opaque = "user=alice", "password=correcthorse99", "https://db.example.com", "Zk3vQ9xWb7LmT2pRs8Yd"
    texts = [login, f"{login} {secret}", f"{login} {url}", f"{login} {secret} {url}", f"{login}{' ' * 300}{secret}", opaque,
             f"{login} {opaque}"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r.id: [s.kind for s in r.credentials] for r in find_credentials(rows).collect()}
    assert got == {0: [], 1: ["login", "assign"], 2: [], 3: ["login", "assign", "endpoint"], 4: ["assign"], 5: [],
                   6: ["login", "opaque"]}


def test_long_parts_do_not_use_up_the_scope(spark):
    # Credentials here are made up for the test.
    key, opaque, url = "0123456789abcdef" * 16, "Zk3vQ9xWb7LmT2pRs8Yd", "https://db.example.com/" + "q" * 250
    texts = [f"{key} user=alice", f"{key}{' ' * 200}user=alice", f"{key}{' ' * 201}user=alice",
             f"{url} user=alice {opaque}", f"password={'q' * 250}.{opaque} user=alice"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r.id: [s.kind for s in r.credentials] for r in find_credentials(rows).collect()}
    assert got == {0: ["hex", "login"], 1: ["hex", "login"], 2: ["hex"], 3: ["endpoint", "login", "opaque"],
                   4: ["assign", "login"]}  # the token is a part of the password
