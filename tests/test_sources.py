"""Inbox listing and decoding.

Paths and file bodies are made up for the test; one body is deliberately
corrupt (invalid UTF-8).
"""

from orderlens.sources.inbox import decode_documents, scan_documents

INBOX = "file:/srv/orders/inbox"


def test_scan_documents(spark):
    paths = [
        f"{INBOX}/PN%20001_A45.pdf",
        f"{INBOX}/B.PDF",
        f"{INBOX}/c.Pdf",
        f"{INBOX}/~$lock.pdf",
        f"{INBOX}/_x.pdf",
        f"{INBOX}/a+b.pdf",
        f"{INBOX}/note.pdf.part",
        f"{INBOX}/sheet.xlsx",
        f"{INBOX}/LocationA/Processados/old.pdf",
        "file:/srv/orders/other/z.pdf",
    ]
    files = spark.createDataFrame(
        [(i, p, None, 0, bytearray()) for i, p in enumerate(paths)],
        "file_id long, path string, modification_time timestamp, length long, content binary",
    )
    names = sorted(r.file_name for r in scan_documents(files, INBOX).collect())
    assert names == ["B.PDF", "PN 001_A45.pdf", "_x.pdf", "a+b.pdf", "c.Pdf", "~$lock.pdf"]


def test_decode_documents(spark):
    bodies = [
        b"a\x0c\x0cb",
        b"\x0ca\x0c",
        b"",
        b"\x0c\x0c",
        b"  \x0c",
        b"\xff\xfe bad",
        b"a\x0c\n",
        "Preço\x0cpágina".encode(),
    ]
    files = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(bodies)], "file_id long, content binary")
    got = [r.text for r in decode_documents(files).orderBy("file_id").collect()]
    assert got == ["a\nb", "a", None, None, "  ", None, "a\n\n", "Preço\npágina"]


def test_custom_decoder(spark):
    def pages(body: bytes):
        if body.startswith(b"!"):
            raise ValueError("cannot read")
        return body.decode().split("|")

    files = spark.createDataFrame([(1, bytearray(b"x||y")), (2, bytearray(b"!oops"))], "file_id long, content binary")
    rows = decode_documents(files, pages).orderBy("file_id").collect()
    assert [(r.text, r.undecodable) for r in rows] == [("x\ny", False), (None, True)]
