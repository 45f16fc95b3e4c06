"""WARC derivatives: metadata and plain-text conversion records for archived responses."""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.html_leaves import plain_text

RECORD = "warc_type string, record_id string, refers_to string, headers map<string,string>, block string"
#: Headers of the response record that its derivatives carry on.
KEPT = ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID", "WARC-IP-Address")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order, and the payload as it was sent."""
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(n.strip(), v.strip()) for n, colon, v in (x.partition(":") for x in lines) if colon], payload


def decoded(payload: bytes, headers: dict[str, str]) -> str:
    """The payload as text: chunks joined, compression undone, bytes decoded. What is broken
    stays as it was sent."""
    if headers.get("transfer-encoding", "").lower() == "chunked":
        whole, rest = [], payload
        while rest:
            size, line, rest = rest.partition(b"\r\n")
            n = int(size.split(b";")[0], 16) if re.fullmatch(rb"[0-9a-fA-F]+(;.*)?", size) else 0
            if not line or not n:
                break
            whole.append(rest[:n])
            rest = rest[n + 2 :]
        payload = b"".join(whole) or payload
    try:
        if "gzip" in headers.get("content-encoding", ""):
            payload = gzip.decompress(payload)
        elif "deflate" in headers.get("content-encoding", ""):
            payload = zlib.decompress(payload)
    except (OSError, EOFError, zlib.error):
        pass
    named = _CHARSET.search(headers.get("content-type", ""))
    try:
        return payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def derivatives(record_id: str, source: dict[str, str], block: bytes) -> Iterator[tuple]:
    """The metadata and the conversion record of one response, linked to each other."""
    status, sent, payload = split_http(block)
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {record_id}')}>" for kind in ("metadata", "conversion")}
    payload_digest = source.get("WARC-Payload-Digest") or digest(payload)
    fields = [
        ("derived-conversion", ids["conversion"]),
        ("source-payload-digest", payload_digest),
        ("source-block-digest", source.get("WARC-Block-Digest") or digest(block)),
        ("http-status", status),
        *((f"http-header-{name.lower()}", value) for name, value in sent),
    ]
    latest = {name.lower(): value for name, value in sent}
    kind = latest.get("content-type", "text/html").split(";")[0].strip().lower()
    text = decoded(payload, latest)
    bodies = {
        "metadata": ("application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in fields)),
        "conversion": ("text/plain; charset=UTF-8", plain_text(text) if "html" in kind else text),
    }
    for name, (content_type, body) in bodies.items():
        data = body.encode("utf-8", "replace")
        headers = {
            "WARC-Type": name,
            "WARC-Record-ID": ids[name],
            "WARC-Refers-To": record_id,
            **{k: source[k] for k in KEPT if source.get(k)},
            "Content-Type": content_type,
            "WARC-Block-Digest": digest(data),
            "Content-Length": str(len(data)),
        }
        yield name, ids[name], record_id, headers, data.decode()


def build_derivatives(records: DataFrame) -> DataFrame:
    """Two records for every response: ``metadata`` and ``conversion``.

    ``records`` has ``record_id``, ``headers`` (the WARC headers as a map) and ``block`` (the
    HTTP message as bytes). Returns ``warc_type, record_id, refers_to, headers, block``. Both
    derivatives name the response in ``WARC-Refers-To``; the metadata keeps its HTTP status
    and headers and its payload and block digests, and names the conversion, which holds the
    page's text in UTF-8. Record ids follow from the response's id, so a rerun gives the same
    records.

    Only rows whose ``WARC-Type`` is ``response`` are converted. A null block counts as
    empty, null headers as none; a row without ``record_id`` cannot be referred to and gives
    no records. Repeated responses give repeated records. Other columns are left out.
    """
    responses = records.where((F.col("headers")["WARC-Type"] == "response") & F.col("record_id").isNotNull())

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                rows = [
                    r
                    for record_id, headers, block in zip(part["record_id"], part["headers"], part["block"])
                    for r in derivatives(record_id, dict(headers or {}), bytes(block or b""))
                ]
                yield pd.DataFrame(rows, columns=names)

    return responses.select("record_id", "headers", "block").mapInPandas(convert, RECORD)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC/1.1 files, one for each partition.

    A record is its header lines, an empty line and its block; two line breaks end it.
    """
    order = F.array(*[F.lit(n) for n in ("WARC-Type", "WARC-Record-ID")])
    names = F.array_distinct(F.concat(order, F.array_sort(F.map_keys("headers"))))
    lines = F.transform(names, lambda n: F.concat(n, F.lit(": "), F.element_at("headers", n)))
    record = F.concat(F.lit("WARC/1.1\r\n"), F.array_join(lines, "\r\n"), F.lit("\r\n\r\n"), F.col("block"))
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
