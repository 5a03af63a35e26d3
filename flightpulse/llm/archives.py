"""Converting legacy ARC archives to WARC, and reading WARC archives back.

An ARC file begins with a record that names its version and the fields of its
header lines; each record is a header line, as many bytes as that line
declares, and a line end.  The converter keeps every record and synthesises
what WARC asks for and ARC lacks: a record id, a UTC timestamp, a type and a
SHA-256 payload digest.

Of records with equal payloads only the first carries the payload; the others
are revisit records that refer to it.  Small payloads are always written.

Defined cases: an archive without records gives none; a record whose block is
no HTTP response is a ``resource``, with the whole block as payload; exactly
repeated records (same header line and block) share one id and one type.  A
declared length beyond the end of a file raises an error instead of losing rows.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "id string, uri string, ip string, date string, type string, head binary, payload binary, digest string"
END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record after the version record; gzip is undone."""
    file = gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    fields: list[str] = []
    while line := file.readline():
        if not line.strip():
            continue
        length = int(line.split()[-1])
        block = file.read(length)
        if len(block) < length:
            raise ValueError(f"a record declares {length} bytes, {len(block)} are left")
        if not fields:
            version, names = block.split(b"\n")[:2]
            if version.split()[0] not in (b"1", b"2"):
                raise ValueError(f"unknown ARC version: {version[:40]!r}")
            fields = names.decode("latin-1").split()
            continue
        # Only the URL, the first field, may hold spaces.
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        yield dict(zip(fields, values, strict=True)), block


def warc_date(stamp: str) -> str:
    """``YYYYMMDDhhmmss``, or a shorter prefix of it, as an ISO timestamp in UTC."""
    full = stamp + "00000101000000"[len(stamp) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def read_arc(archives: DataFrame) -> DataFrame:
    """The records of ARC files given as rows with a binary ``content``, with WARC ids, dates, types and digests."""

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for content in files["content"]:
                rows = []
                for fields, block in arc_records(content):
                    is_http = block.startswith(b"HTTP/")
                    head, end, payload = block.partition(END) if is_http else (b"", b"", block)
                    digest = sha256(payload).hexdigest()
                    own = uuid.uuid5(uuid.NAMESPACE_URL, f"{fields} {head!r} {digest}")
                    kind = "response" if is_http else "resource"
                    date = warc_date(fields["Archive-date"])
                    rows.append((str(own), fields["URL"], fields["IP-address"], date, kind, head + end, payload, digest))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])

    return archives.select("content").mapInPandas(parsed, RECORD)


def with_revisits(records: DataFrame, order: Column, least_bytes: int = 100) -> DataFrame:
    """Adds ``refers_to``: the id of the first record (by ``order``) with the same payload, null for that one.

    Only ids and digests are compared; payloads move once, to their decision by record id.
    """
    slim = records.where(F.octet_length("payload") >= least_bytes).select("id", "digest", F.struct(order.alias("rank"), "id").alias("key"))
    firsts = slim.groupBy("digest").agg(F.min("key").alias("first"))
    later = slim.join(firsts, "digest").where("id <> first.id").select("id", F.col("first.id").alias("refers_to")).distinct()
    return records.join(later, "id", "left")


def warc_text(records: DataFrame) -> DataFrame:
    """Each record as ``value``, its WARC form without the closing blank lines."""
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise(F.col("type"))),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), "id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "uri"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.concat(F.lit("WARC-Refers-To: <urn:uuid:"), "refers_to", F.lit(f">\r\nWARC-Profile: {REVISIT_PROFILE}")),
        F.when(F.col("type") == "response", "Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    # concat_ws leaves out lines that are null.
    head = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n")).cast("binary")
    return records.select(F.concat(head, block).cast("string").alias("value"))


def write_warc(records: DataFrame, folder: str, per_file: int = 50_000) -> None:
    """Write records (see :func:`with_revisits`) as gzipped WARC files of at most ``per_file`` records."""
    writer = warc_text(records).write.option("lineSep", END.decode()).option("compression", "gzip")
    writer.option("maxRecordsPerFile", per_file).text(folder)


def warc_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an open WARC file."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip()] = value.strip()
        yield fields, file.read(int(fields["Content-Length"]))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """``id, type, uri, date, refers_to, head, payload_bytes, payload_digest`` of every record in a folder.

    Length and digest are those of the payload found in the archive; a revisit
    has no payload, so its length is null and its digest the declared one.
    """

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for content in files["content"]:
                rows = []
                with gzip.open(io.BytesIO(content)) as file:
                    for fields, block in warc_records(file):
                        kind = fields["WARC-Type"]
                        head, end, payload = (b"", b"", block) if kind == "resource" else block.partition(END)
                        size, digest = str(len(payload)), sha256(payload).hexdigest()
                        if kind == "revisit":
                            size, digest = None, fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        ids = [fields.get(k, "").removeprefix("<urn:uuid:").removesuffix(">") or None for k in ("WARC-Record-ID", "WARC-Refers-To")]
                        rows.append((ids[0], kind, fields["WARC-Target-URI"], fields["WARC-Date"], ids[1], (head + end).decode("latin-1"), size, digest))
                yield pd.DataFrame(rows, columns=["id", "type", "uri", "date", "refers_to", "head", "size", "payload_digest"], dtype=object)

    files = spark.read.format("binaryFile").load(folder).select("content")
    schema = "id string, type string, uri string, date string, refers_to string, head string, size string, payload_digest string"
    return files.mapInPandas(parsed, schema).withColumn("payload_bytes", F.col("size").cast("long")).drop("size")


def convert(archives: DataFrame, folder: str, order: Column) -> DataFrame:
    """Convert ARC files (rows with a binary ``content``) to WARC files in ``folder`` and read those back.

    ``order`` ranks records with equal payloads by their ARC fields (``uri``, ``date``, ``head`` ...);
    the first keeps the payload.  Revisits take their payload's length from the record they refer to.
    """
    write_warc(with_revisits(read_arc(archives), order), folder)
    written = read_warc(archives.sparkSession, folder)
    # Every record looks up the one that has its payload: itself, unless it is a revisit.
    owners = written.where("type <> 'revisit'").select(F.col("id").alias("owner"), F.col("payload_bytes").alias("full"), F.col("head").alias("owner_head"))
    return (
        written.withColumn("owner", F.coalesce("refers_to", "id"))
        .join(owners.dropDuplicates(["owner"]), "owner")
        .withColumn("payload_bytes", F.col("full"))
        .withColumn("refers_to_head", F.when(F.col("refers_to").isNotNull(), F.col("owner_head")))
        .drop("owner", "full", "owner_head")
    )
