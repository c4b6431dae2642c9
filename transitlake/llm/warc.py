"""Writes web pages to WARC files, one gzip member for each record, and reads them back in order.

Payloads that occur more than once are stored once, as a response; the other
pages have revisit records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.tables import saved
from transitlake.llm.shared_files import new_folder, store_of

CHUNK_BYTES = 1 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_bytes(fields: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member. Null fields are left out, and line ends in values are escaped."""
    head = {"WARC-Type": fields.pop("WARC-Type")} | fields | {"Content-Length": str(len(block))}
    clean = {k: v.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A") if k == "WARC-Target-URI" else v for k, v in head.items() if v is not None}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in clean.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def plain_digest(stated: str) -> tuple[str, str]:
    """(algorithm, lower-case hex) of a digest field; public archives state SHA-1 in base32."""
    name, _, value = stated.partition(":")
    if name.lower() == "sha1" and len(value) == 32:
        value = base64.b32decode(value, casefold=True).hex()
    return name.lower(), value.lower()


def page_record(page: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}')}>"


def read_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Reads (fields, block) of each record of a compressed WARC file, holding one record at a time.

    The names of fields are given in lower case, as their case means nothing. Raises
    ValueError where a record is cut short, is not framed as its length says, or does not
    have the SHA-1 digest that it states; other digests are not checked.
    """
    waiting = b""
    while waiting := waiting or file.read(CHUNK_BYTES):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not waiting and not (waiting := file.read(CHUNK_BYTES)):
                raise ValueError("the last record is cut short")
            parts.append(unpacker.decompress(waiting))
            waiting = unpacker.unused_data
        head, border, rest = b"".join(parts).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = int(fields.get("content-length", -1))
        if not version.startswith("WARC/") or not border or length < 0 or rest[length:] != b"\r\n\r\n":
            raise ValueError("a record is not framed as its length says")
        block = rest[:length]
        kind, digest = plain_digest(fields.get("warc-block-digest", ""))
        if kind == "sha1" and digest != hashlib.sha1(block).hexdigest():
            raise ValueError(f"a record does not have its digest: {fields.get('warc-record-id')}")
        yield fields, block


def choose_responses(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Adds payload, payload_digest and refers_to: the largest page_id with an equal payload, null for that page itself.

    Payloads of fewer than least_bytes bytes never refer to another.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload.cast("binary")).alias("payload_digest"))
    large = pages.where(F.octet_length("payload") >= least_bytes)
    shared = large.groupBy("payload_digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("times")).where("times > 1")
    # Only payloads that occur again are looked up.
    pages = pages.join(shared, "payload_digest", "left")
    return pages.withColumn("refers_to", F.when(F.col("page_id").eqNullSafe(F.col("latest")), None).otherwise(F.col("latest"))).drop("latest", "times")


def write_warc(pages: DataFrame) -> DataFrame:
    """Writes pages (page_id, url, html) to WARC files in a new shared folder; returns (file, n_records).

    A null html is an empty payload. A null page_id or url is left out of its
    record. Each task writes one file as it goes; a repeated task writes
    another, which no row names.
    """
    folder = new_folder(pages.sparkSession, "warc")
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        n, file = 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if file is None:
                    name = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    store, inside = store_of(name)
                    file = store.open_output_stream(inside, compression=None)
                page, payload, refers = row["page_id"], row["payload"].encode(), row["refers_to"]
                fields = {
                    "WARC-Type": "response" if refers is None else "revisit",
                    "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if page is None else page_record(page),
                    "WARC-Date": written_at,
                    "WARC-Target-URI": row["url"],
                    "WARC-Page": None if page is None else str(page),
                    "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
                }
                if refers is None:
                    fields["WARC-Block-Digest"] = f"sha1:{row['payload_digest']}"
                else:
                    fields |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": page_record(refers), "WARC-Refers-To-Page": str(refers)}
                file.write(record_bytes(fields, payload if refers is None else b""))
                n += 1
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "n_records": [n]})

    return saved(choose_responses(pages).mapInArrow(run, "file string, n_records long"), "archives")


def read_warc(files: DataFrame) -> DataFrame:
    """Reads the records of files (file): (page_id, record_type, payload_digest, refers_to, payload), payload null for revisits.

    Fields that a record lacks are null, so archives of other writers can be read too;
    the payload is the record's whole block.
    """
    names = ["page_id", "record_type", "payload_digest", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def run(batches):
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            store, inside = store_of(name)
            rows, held = [], 0
            with store.open_input_stream(inside, compression=None) as file:
                for fields, block in read_records(file):
                    page, refers = fields.get("warc-page"), fields.get("warc-refers-to-page")
                    kind, digest = fields["warc-type"], plain_digest(fields.get("warc-payload-digest", ""))[1]
                    rows.append((page and int(page), kind, digest or None, refers and int(refers), block if kind == "response" else None))
                    held += len(block)
                    if held > CHUNK_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    spread = files.select("file").repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "file")
    return spread.mapInArrow(run, "page_id long, record_type string, payload_digest string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives the pages table and reads every record back, revisits with the size of the payload that they refer to."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet"))
    records = read_warc(write_warc(pages)).withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload")
    records = saved(records, "records")
    # The pages that others refer to are few, whatever the number of revisits.
    named = records.where("record_type = 'revisit'").select(F.col("refers_to").alias("page_id")).distinct()
    sizes = records.join(named, "page_id", "left_semi").groupBy(F.col("page_id").alias("refers_to")).agg(F.max("payload_bytes").alias("full_bytes"))
    return records.join(sizes, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
