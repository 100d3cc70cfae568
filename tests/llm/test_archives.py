"""Archives written, read back, and compared with Python's own ZIP reader."""

import hashlib
import io
import zipfile

import pytest

from plumage.llm import zip_archive
from plumage.llm.files import new_folder
from plumage.llm.web_archive import read_archives, write_archives


class Bytes:
    def __init__(self, data):
        self.data = data

    def size(self):
        return len(self.data)

    def read_at(self, size, at):
        return self.data[at:at + size]


@pytest.mark.parametrize("wide", [False, True])
def test_members_are_found_in_either_form(wide, monkeypatch):
    if wide:  # makes Python write the 64-bit directory for a small archive
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out, parts = io.BytesIO(), {"a/b.txt": b"x" * 50, "é.bin": bytes(range(256)), "none": b""}
    with zipfile.ZipFile(out, "w") as archive:
        for name, data in parts.items():
            archive.writestr(name, data)
        archive.writestr("packed", b"y" * 99, zipfile.ZIP_DEFLATED)
        archive.comment = b"a note"
    file = Bytes(out.getvalue())
    assert {n: file.read_at(m.size, m.start) for n, m in zip_archive.members(file).items()} == parts
    with pytest.raises(ValueError):
        zip_archive.members(Bytes(out.getvalue()[:40]))


def test_pages_come_back(spark):
    shared, small = "<p>é</p>" * 20, "<p>short</p>"
    rows = [(4, "http://a\r\nX: 1", shared), (2, None, shared), (9, "http://b", shared), (1, "u", small), (3, "u", small),
            (5, "u", None), (6, "u", "\r\n\r\n" * 40), (7, "u", "long " * 100_000)]
    pages = spark.createDataFrame([(*r, "d") for r in rows], "page_id long, url string, html string, digest string")
    got = {r.page_id: tuple(r)[1:] for r in read_archives(write_archives(pages, new_folder(spark, "test"))).collect()}
    for page_id, _, html in rows:
        data = (html or "").encode()
        revisit = 2 if page_id in (4, 9) else None
        assert got[page_id] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", revisit)
    assert len(got) == len(rows)
    assert read_archives(write_archives(pages.limit(0), new_folder(spark, "test"))).collect() == []


def test_pages_without_id_and_repeated_rows(spark):
    shared = "<p>the same</p>" * 20
    rows = [(None, "u", shared), (None, "u", None), (3, "u", shared), (3, "u", shared), (4, "u", shared)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = read_archives(write_archives(pages, new_folder(spark, "test"))).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in got) == [
        (0, 0, "response", None), (0, 300, "response", None), (3, 300, "response", None), (3, 300, "response", None), (4, 300, "revisit", 3)]
