"""Web pages as WARC records in ZIP packages, and reading them back in place.

A package is a ZIP file with two members, stored as they are: ``archive/data.warc.gz``, one
gzip member per record, and ``indexes/index.jsonl``, one line per record with its offset
and length. Since the members aren't compressed by ZIP, a record lies at a known place of
the package file and is read by its byte range; nothing is extracted.

Pages with equal payloads are stored once: the one with the smallest id as a ``response``,
the others as ``revisit`` records that refer to it.

Packages are written by executors to the shared work folder through ``pyarrow.fs``, which
opens local, HDFS and object-store paths. Names are unique to each attempt of a task, and
only the packages that successful tasks report are read, so lost executors leave no trace.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from trendlens.llm.texts import read_corpus_table
from trendlens.session import new_run_dir, ship_package
from trendlens.sources.sinks import materialize

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
# A package is closed after this many bytes of records.
PACKAGE_BYTES = 64 << 20
# Records are read in blocks of about this size, and a task gets a few blocks.
BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK = 8
_RECORD_DATE = "2000-01-01T00:00:00Z"

#: A record that was read back; a revisit has no payload of its own.
RECORD = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("payload_bytes", T.LongType()),
        T.StructField("payload_digest", T.StringType()),
        T.StructField("refers_to", T.LongType()),
    ]
)

# Structures of the ZIP format: signature and the fields that follow it.
_END = struct.Struct("<4s4H2LH")
_END64_LOCATOR = struct.Struct("<4sLQL")
_END64 = struct.Struct("<4sQ2H2L4Q")
_ENTRY = struct.Struct("<4s6H3L5H2L")
_LOCAL = struct.Struct("<4s5H3L2H")
_FULL32, _FULL16 = 0xFFFFFFFF, 0xFFFF


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _open(path: str):
    system, inner = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
    return system, inner


# --- records -----------------------------------------------------------------------


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One gzip member with the record of a page. A revisit keeps the HTTP header, which tells
    the payload's length, and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": _RECORD_DATE,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:  # a line end in it would end the header field
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _page_number(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return None if number in ("", "None") else int(number)


def _header_fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)


def parse_record(member: bytes) -> dict:
    """Page id, URL, type, payload (None for a revisit), full payload length and digest, and
    the page a revisit refers to."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = _header_fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": _page_number(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload": None if revisit else payload,
        "payload_bytes": int(_header_fields(http)["Content-Length"]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        "refers_to": _page_number(fields.get("WARC-Refers-To")),
    }


# --- packages ----------------------------------------------------------------------


def write_package(path: str, records: list[bytes]) -> None:
    """Writes one package; sizes beyond 4 GB use the ZIP64 fields."""
    system, inner = _open(path)
    with system.open_output_stream(inner) as stream, zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
        offset, lines = 0, []
        with package.open(ARCHIVE, "w", force_zip64=True) as member:
            for record in records:
                lines.append(json.dumps({"offset": offset, "length": len(record)}))
                member.write(record)
                offset += len(record)
        package.writestr(INDEX, "".join(line + "\n" for line in lines))


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and length in the file of each stored member's data, by name.

    Reads the end record, the ZIP64 end record where fields overflow, and the central
    directory; compressed members can't be read in place and are left out.
    """
    size = file.size()
    tail_bytes = min(size, _END.size + _FULL16 + _END64_LOCATOR.size)
    tail = file.read_at(tail_bytes, size - tail_bytes)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    *_, count, length, start, _ = _END.unpack_from(tail, at)
    if (count == _FULL16 or _FULL32 in (length, start)) and tail[at - _END64_LOCATOR.size :].startswith(b"PK\x06\x07"):
        end64 = _END64_LOCATOR.unpack_from(tail, at - _END64_LOCATOR.size)[2]
        *_, count, length, start = _END64.unpack(file.read_at(_END64.size, end64))
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        entry = _ENTRY.unpack_from(directory, at)
        method, packed, full, name_length, extra_length, note_length, header = entry[4], *entry[8:13], entry[16]
        at += _ENTRY.size
        name = directory[at : at + name_length].decode()
        extra = directory[at + name_length : at + name_length + extra_length]
        at += name_length + extra_length + note_length
        while extra:
            kind, length = struct.unpack_from("<2H", extra)
            if kind == 1:  # the fields that overflow, in this order
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                full = next(wide) if full == _FULL32 else full
                packed = next(wide) if packed == _FULL32 else packed
                header = next(wide) if header == _FULL32 else header
            extra = extra[4 + length :]
        if method == zipfile.ZIP_STORED:
            local = _LOCAL.unpack(file.read_at(_LOCAL.size, header))
            members[name] = (header + _LOCAL.size + local[9] + local[10], packed)
    return members


def record_ranges(path: str) -> list[tuple[int, int]]:
    """Offset and length in the package file of every record, from its index."""
    system, inner = _open(path)
    with system.open_input_file(inner) as file:
        members = stored_members(file)
        archive, (start, length) = members[ARCHIVE][0], members[INDEX]
        lines = map(json.loads, file.read_at(length, start).splitlines())
        return [(archive + line["offset"], line["length"]) for line in lines]


# --- jobs --------------------------------------------------------------------------


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (``page_id, url, html``) as packages below ``folder``; returns the
    ``path`` of each. Of pages with equal html the first by id is stored in full."""
    ship_package(pages.sparkSession)
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    by_id = rows.groupBy("digest", "page_id").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "n")).alias("first")
    groups = by_id.groupBy("digest").agg(first, F.sum("n").alias("n")).where("n > 1").drop("n")
    # Read from a table of their own, they leave Spark free to split the pages of a large group.
    groups = materialize(pages.sparkSession, groups, "shared-payloads")
    later = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first.page_id")), F.lit(False))
    shared = F.col("first").isNotNull()
    marked = rows.join(groups, "digest", "left").withColumn("revisit", shared & later)
    if not groups.where("first.n > 1").isEmpty():
        # Rows that repeat the first id as well: one of them is the response.
        same = shared & ~later & (F.col("first.n") > 1)
        number = F.row_number().over(Window.partitionBy("digest").orderBy("url"))
        marked = marked.where(~same).union(marked.where(same).withColumn("revisit", number > 1))
    marked = marked.select("page_id", "url", "html", "revisit", F.col("first.page_id").alias("refers_to"))

    def write(batches):
        paths, records, size = [], [], 0

        def close():
            paths.append(f"{folder}/{uuid.uuid4().hex}.wacz")
            write_package(paths[-1], records)

        for batch in batches:
            for page_id, url, html, revisit, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                html = html.encode()
                records.append(warc_record(page_id, url, html, payload_digest(html), refers_to, revisit))
                size += len(records[-1])
                if size >= PACKAGE_BYTES:
                    close()
                    records, size = [], 0
        if records:
            close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])

    return materialize(pages.sparkSession, marked.mapInArrow(write, "path string"), "package-paths")


def read_packages(packages: DataFrame) -> DataFrame:
    """The records of packages (``path``) with the fields of ``parse_record``.

    Indexes are read first; then records are dealt out by blocks of their packages, so that
    a large package is read by many tasks. The records of a block are read at once.
    """
    ship_package(packages.sparkSession)

    def locate(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                starts, lengths = zip(*record_ranges(path))
                columns = [pa.array([path] * len(starts)), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["path", "start", "length"])

    def read(batches):
        for batch in batches:
            for path, block in zip(batch.column("path").to_pylist(), batch.column("records").to_pylist()):
                system, inner = _open(path)
                first, last = block[0]["start"], block[-1]["start"] + block[-1]["length"]
                with system.open_input_file(inner) as file:
                    data = file.read_at(last - first, first)
                rows = [parse_record(data[r["start"] - first :][: r["length"]]) for r in block]
                yield pa.RecordBatch.from_pylist(rows, schema=to_arrow_schema(RECORD))

    ranges = packages.repartition("path").mapInArrow(locate, "path string, start long, length long")
    blocks = ranges.groupBy("path", F.floor(F.col("start") / BLOCK_BYTES).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("start", "length"))).alias("records")
    )
    # The index is tiny beside the records, so its size can't tell how many tasks to use.
    blocks = materialize(packages.sparkSession, blocks.select("path", "records"), "record-blocks")
    return blocks.repartition(-(-blocks.count() // BLOCKS_PER_TASK) or 1).mapInArrow(read, RECORD)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Writes pages to packages in a new folder and returns the records read back.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. There is
    one record per row. Null html is an empty payload; empty payloads equal each other.
    Repeated rows with the same id and html become one response and revisits of it. A null
    id comes after all others. An empty table gives an empty result.
    """
    folder = new_run_dir(pages.sparkSession, "web-archive")
    return read_packages(write_packages(pages, folder))


def archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record, described without its payload."""
    records = archive_pages(read_corpus_table(spark, tables_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
