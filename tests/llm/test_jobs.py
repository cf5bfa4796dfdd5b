"""The jobs over a folder of tables, against plain Python, on small made-up tables."""

import hashlib
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from candela.llm import jobs

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Made-up credentials.
SECRETS = ["api_key: 'abcdefghijkl'", "PASSWORD=\"1234567890ab\"", "token=short",
           "AKIAABCDEFGHIJKLMN", "0123456789abcdef", "aKq7Lm2Zx9vT4bWc8RnY5hD3fJ"]


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["river", "Stone", "é😀", "bank", "you", "late", "idiot", "tree", "1999"]
    lines = [" ".join(rng.choices(words, k=6)) for _ in range(5)] + ["  Menu\t", "menu", "ÄÖ", ""]
    passage = " ".join(rng.choices(words, k=70))
    found = {3: None, 4: "", 7: "\n\n", 8: " ", 9: "x"}
    for number in range(60):
        parts = rng.choices(lines, k=3) + [" ".join(rng.choices(words, k=rng.randint(0, 60)))]
        parts += [rng.choice(SECRETS)] * (number % 3 == 0) + [passage] * (number % 7 == 0)
        rng.shuffle(parts)
        found[10 + 3 * number] = rng.choice(["\n", "\r\n", "\n"]).join(parts)
    return found | {1000 + i: found[10 + 21 * i] for i in range(5)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, text, "en" if i % 2 else "de", f"s{i % 4}", len(text or ""))
            for i, text in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, "
                          "n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int("idiot" in (text or "")), i % 2) for i, text in texts.items()],
                          "doc_id long, toxic int, quality int").write.parquet(
        f"{path}/labels.parquet")
    hosts = ["a.com", "EXAMPLE.com", "www.example.com", "b.net", "x.www.example.com", "c.org",
             "notexample.com", "net"]
    urls = [f"http://{host}{rest}" for host in hosts for rest in
            ("", "/en/1", "/en", "/es/2?q=/fr/", "/fr/#x", "?a=://b.net/es/", "#/en/")]
    spark.createDataFrame(list(enumerate([*urls, None, "", "a.com/en/", "://net/es/"])),
                          "page_id long, url string").write.parquet(f"{path}/pages.parquet")
    return path


def rows_of(df, *columns):
    rows = df.collect()
    found = {row[0]: tuple(row[c] for c in columns) for row in rows}
    assert len(found) == len(rows)
    return found


def test_repeated_lines(spark, folder, texts):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    docs = Counter(k for text in texts.values() for k in {key(x) for x in (text or "").split("\n")})
    expected = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or docs[key(x)] < 10]
        expected[doc] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert any(row[1] for row in expected.values())
    assert rows_of(jobs.repeated_lines_dropped(spark, folder),
                   "n_lines", "n_dropped", "kept_sha256") == expected


def test_edited_copies(spark, folder, texts):
    order = sorted(texts, reverse=True)
    expected = {}
    for doc, following in zip(order, order[1:] + order[:1], strict=True):
        text, after = texts[doc] or "", texts[following] or ""
        third = len(text) // 3
        expected[doc] = (len(text), sha(text[:len(text) - third] + after[:third]))
    result = jobs.document_fingerprints(spark, folder)
    assert rows_of(result, "n_chars", "edited_sha256") == expected
    prints = rows_of(result, "fingerprint", "near_edited", "near_next")
    for a in texts:
        assert all(0 <= near <= 1 for near in prints[a][1:])
        for b in texts:
            assert (prints[a][0] == prints[b][0]) or (texts[a] or "") != (texts[b] or "")


def test_page_rules(spark, folder):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}
    for row in jobs.page_verdicts(spark, folder).join(
            spark.read.parquet(f"{folder}/pages.parquet"), "page_id").collect():
        _, cut, rest = (row["url"] or "").partition("://")
        host = re.match("[^/?#]*", rest)[0] if cut else ""
        path = re.match("[^?#]*", rest[len(host):])[0] if cut else ""
        host = host.translate(LOWER)
        fits = [rule for rule in rules if f".{host}".endswith("." + rule.partition("/")[0])
                and path.startswith("/" + rule.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == rules[rule] if rule else row["verdict"] in ("allow", "block")


def test_secret_spans(spark, folder, texts):
    kinds = [("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                        r"([A-Za-z0-9+/_.=-]+)", 1, 12, re.I | re.A),
             ("access", "AKIA[A-Z0-9]+", 0, 18, 0), ("hex", "[0-9a-f]+", 0, 16, 0)]
    expected = {}
    for doc, text in texts.items():
        found = sorted((m.start(), number, m.end(), kind) for number, (kind, pattern, group, least,
                       flags) in enumerate(kinds) for m in re.finditer(pattern, text or "", flags)
                       if len(m[group]) >= least)
        counts = Counter(span[3] for span in found)
        expected[doc] = (counts["assign"], counts["access"], counts["hex"],
                         sha(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in found)))
    assert rows_of(jobs.document_secrets(spark, folder),
                   "n_assign", "n_access", "n_hex", "base_sha256") == expected


def test_repeated_passages(spark, folder, texts):
    data = {doc: (text or "").encode() for doc, text in texts.items()}
    strings = lambda text: [text[at:at + 200] for at in range(len(text) - 199)]
    counts = Counter(x for text in data.values() for x in strings(text))
    expected = {}
    for doc, text in data.items():
        lost = bytearray(len(text))
        for at, found in enumerate(strings(text)):
            if counts[found] > 1:
                lost[at:at + 200] = b"\x01" * 200
        kept = bytes(byte for byte, gone in zip(text, lost, strict=True) if not gone)
        expected[doc] = (len(text), sum(lost), len(re.findall(b"\x01+", bytes(lost))), sha(kept))
    assert any(row[1] for row in expected.values())
    assert rows_of(jobs.repeated_passages_removed(spark, folder),
                   "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


@pytest.mark.parametrize("job,parts,held,least", [
    (jobs.document_languages, 4, 2, None), (jobs.document_toxicity, 5, 0, 0.5),
    (jobs.document_quality, 5, 0, 0.3)])
def test_held_out_documents_and_thresholds(spark, folder, texts, job, parts, held, least):
    rows = job(spark, folder).collect()
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        assert row["held_out"] == (crc32(str(row["doc_id"]).encode()) % parts == held)
        assert 0 <= row["score"] <= 1
        if least:
            assert row["predicted"] == int(row["score"] >= least)
