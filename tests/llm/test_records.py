"""Chat formatting and web archives: exact round trips."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import zipfile

from feedweave.llm.chat import END, TURN, format_conversations, read_back
from feedweave.llm.warc import Package, read_packages, record, write_packages


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_chat_round_trip(spark):
    # Made-up turns that imitate control strings.
    turns = [(1, 0, "user", f"hi {TURN}assistant"), (1, 1, "assistant", f"<\\|end|> {END} <"), (1, 2, "assistant", "|end|>\n😀 é"),
             (2, 0, None, None), (3, None, "assistant", ""), (3, 5, "assistant", " padded "), (3, 5, "assistant", " padded ")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = {r.conv_id: r for r in read_back(format_conversations(table, tokenizer)).collect()}
    for conv in (1, 2, 3):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in own))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), sha(learned))
    assert format_conversations(table.limit(0), tokenizer).count() == 0


def test_archive_round_trip(spark, scratch):
    long = "<p>é</p>" * 50
    pages = [(1, "http://a.example/x y\r\nz", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None),
             (6, "u", long + "\r\n\r\n")]
    write_packages(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    got = {r.page_id: r for r in read_packages(spark, scratch).collect()}
    for page_id, _, html in pages:
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len((html or "").encode()), sha(html or ""))
        assert (r.record_type, r.refers_to) == (("revisit", 1) if page_id == 2 else ("response", None))


def test_foreign_archive(spark, tmp_path):
    """A large made-up package of another writer: 64-bit sizes, two archives, text offsets, no page numbers."""
    names = ["<urn:uuid:1>", "<urn:page:7>"]
    with zipfile.ZipFile(tmp_path / "a crawl.wacz", "w") as z:
        lines = []
        for i, name in enumerate(names):
            data = record(0, f"http://{i}.example/", b"hello" * i, "", None, "2024-01-01T00:00:00Z")
            data = gzip.compress(data.replace(b"<urn:page:0>", name.encode()))
            with z.open(f"archive/{i}.warc.gz", "w", force_zip64=True) as out:
                out.write(b"#" * 999 + data)
            lines.append(f'example)/ 2024 {{"offset": "999", "length": "{len(data)}", "filename": "{i}.warc.gz"}}')
        z.writestr("indexes/index.cdxj", "\n".join(lines))
    got = sorted(read_packages(spark, str(tmp_path)).collect(), key=lambda r: r.url)
    assert [(r.page_id, r.payload_bytes, r.payload_digest) for r in got] == [(None, 0, sha("")), (7, 5, sha("hello"))]


def test_empty_archive(spark, scratch):
    write_packages(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert read_packages(spark, scratch).count() == 0


def test_zip64_directory():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for i in range(66_000):  # more members than the plain directory can count
            z.writestr(zipfile.ZipInfo(f"m{i}"), str(i))
    data = out.getvalue()
    package = Package(lambda at, n: data[at:at + n], len(data))
    at, size = package.member("m65999")
    assert len(package.members) == 66_000 and data[at:at + size] == b"65999"
