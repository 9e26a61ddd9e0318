import base64
import hashlib

import pytest
import zstandard

from loglens.llm import warc


def made_up_pages():
    rows = [(i, f"https://host{i % 7}.example/{i}", f"<html><body><p>Page {i % 40} of the site, été</p>{'<br>' * (i % 9)}</body></html>") for i in range(500)]
    rows += [(500, None, None), (501, "https://x.example/a b\nWARC-Type: revisit", ""), (502, "", "\r\n\r\nPK*M\x18\0\0\0\0"), (503, "u", "x" * 9_000_000)]
    return rows + [(None, "u", "no key"), (504, "u", "no key"), (None, "u", "only once"), (505, "u", "twice"), (505, "u", "twice")]


@pytest.mark.parametrize("least", [0, 20])
def test_round_trip(spark, tmp_path, least):
    rows = made_up_pages()
    df = spark.createDataFrame([(*r, "x") for r in rows], "id long, url string, html string, digest string").repartition(3)
    warc.write_archives(df, "id", "url", "html", f"{tmp_path}/a", least)
    got = warc.read_archives(spark, f"{tmp_path}/a").collect()
    assert not [r for r in got if r.problem]
    largest, expected = {}, []
    for key, _, html in rows:
        if len((html or "").encode()) >= least and key is not None:
            largest[html or ""] = max(key, largest.get(html or "", -1))
    for key, _, html in rows:
        payload = (html or "").encode()
        first = largest.get(html or "")
        refers = str(first) if first is not None and (key is None or key < first) else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((str(key or "") or ("0" if key == 0 else None), len(payload), digest, refers, "revisit" if refers else "response", None if refers else payload))
    found = [(r.record_id, r.payload_bytes, r.payload_digest, r.refers_to, r.record_type, None if r.payload is None else bytes(r.payload)) for r in got]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert {r.url for r in got if r.record_id == "501"} == {"https://x.example/a%20b%0AWARC-Type:%20revisit"}


def test_archives_are_plain_zstandard(spark, tmp_path):
    df = spark.createDataFrame(made_up_pages(), "id long, url string, html string").coalesce(1)
    warc.write_archives(df, "id", "url", "html", f"{tmp_path}/a")
    (archive,) = [p for p in (tmp_path / "a").iterdir() if p.name.startswith("part-")]
    data = archive.read_bytes()
    assert data[:4] == b"\x5d\x2a\x4d\x18"
    size = int.from_bytes(data[4:8], "little")
    words = zstandard.ZstdCompressionDict(data[8 : 8 + size])
    records = zstandard.ZstdDecompressor(dict_data=words).stream_reader(data[8 + size :], read_across_frames=True).read()
    assert records.count(b"WARC/1.1\r\n") == len(made_up_pages())


def record(head, block):
    return ("WARC/1.0\r\n" + head + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_other_archives_and_damage(spark, tmp_path):
    """Archives as other tools write them: a compressed dictionary or none, folded fields, other record types."""
    head = "WARC-Type: resource\r\nWARC-Record-ID:\r\n <urn:uuid:1>\r\nWARC-Date: 2026-01-01T00:00:00Z\r\nContent-Length: "
    sound, short = record(head + "3", b"abc"), record(head + "4", b"abc")
    nameless, wrong = record("WARC-Type: x\r\nContent-Length: 0", b""), record(head + "3\r\nWARC-Payload-Digest: sha1:AAAA", b"abc")
    words = zstandard.train_dictionary(1000, [f"WARC-Type: resource {i} {i * i}".encode() * 4 for i in range(500)])
    inner = zstandard.ZstdCompressor().compress(words.as_bytes())
    pack, plain = zstandard.ZstdCompressor(dict_data=words).compress, zstandard.ZstdCompressor().compress
    (tmp_path / "one").write_bytes(b"\x5d\x2a\x4d\x18" + len(inner).to_bytes(4, "little") + inner + pack(sound) + pack(short))
    (tmp_path / "two").write_bytes(plain(nameless) + plain(wrong) + plain(b"junk") + plain(sound)[:-3])
    (tmp_path / "three").write_bytes(plain(sound) + b"not a frame")
    (tmp_path / "four").write_bytes(b"")
    got = warc.read_archives(spark, str(tmp_path)).orderBy("archive", "offset").collect()
    by_file = {name: [r.problem for r in got if r.archive.endswith(name)] for name in ("one", "two", "three", "four")}
    assert by_file["one"] == [None, "3 bytes instead of 4"]
    assert by_file["two"][:3] == ["no warc-record-id", "payload differs from its digest", "not a WARC record"]
    assert "cut off" in by_file["two"][3] and len(by_file["two"]) == 4
    assert by_file["three"][0] is None and "no frame" in by_file["three"][1]
    assert by_file["four"] == []
    assert [bytes(r.payload) for r in got if r.record_id == "urn:uuid:1" and not r.problem] == [b"abc", b"abc"]


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "id long, url string, html string"), "id", "url", "html", f"{tmp_path}/a")
    assert warc.read_archives(spark, f"{tmp_path}/a").count() == 0
