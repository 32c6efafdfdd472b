"""Converting ARC web archives to WARC.

ARC is the older format: a version block, then records of one header line
and as many bytes as the line declares. Version 1 lines have five fields,
version 2 lines ten. The converter gives every capture what WARC asks for:
a record id, an ISO date, a type and a digest. The first capture of a
payload becomes a response; later captures of the same payload become
revisits that name it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlake.llm.storage import open_storage, shared_folder, written

RECORDS = ("record_id string, url string, date string, content_type string, http_header binary, payload binary, "
           "digest string")
# Tables of repeated payloads up to this many rows are broadcast; larger ones are joined by shuffle.
SMALL_TABLE = 500_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def arc_records(content: bytes) -> Iterator[tuple[int, list[str], bytes]]:
    """Each capture of an ARC file, plain or gzipped: offset, header fields and block.

    The version block says how many fields a header line has. Fields are
    counted from the right, as unescaped URLs may hold spaces.
    """
    data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    at, fields = 0, 5
    while at < len(data):
        if data[at:at + 1] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at:end if end >= 0 else len(data)].decode("utf-8", "replace").rstrip("\r")
        size = line.rpartition(" ")[2]
        if end < 0 or not size.isdigit() or end + 1 + int(size) > len(data):
            raise ValueError(f"no whole record at byte {at}")
        block = data[end + 1:end + 1 + int(size)]
        if line.startswith("filedesc:"):
            fields = 10 if block[:1] == b"2" else 5
        else:
            yield at, line.rsplit(" ", fields - 1), block
        at = end + 1 + int(size)


def read_arc_files(files: DataFrame) -> DataFrame:
    """The captures in (path, content) rows, as ``spark.read.format("binaryFile")`` gives them.

    An HTTP header, if any, is kept apart from the payload. Record ids follow
    from path and offset, so reading again gives the same ids. NULL content
    has no captures; a broken file raises an error.
    """

    def parse(batches: Iterator) -> Iterator:
        import pyarrow as pa

        names = ["record_id", "url", "date", "content_type", "http_header", "payload", "digest"]
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist(), strict=True):
                rows = []
                for at, line, block in arc_records(content or b""):
                    header, gap, payload = block.partition(b"\r\n\r\n") if block[:5] == b"HTTP/" else (b"", b"", block)
                    # Short dates leave out the smaller units: 2001 is the first second of that year.
                    date = line[2] + "00000101000000"[len(line[2]):]
                    date = datetime.strptime(date, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
                    rows.append((f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}", line[0], date, line[3],
                                 header + gap, payload, hashlib.sha256(payload).hexdigest()))
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)

    return files.select("path", "content").mapInArrow(parse, RECORDS)


def mark_revisits(records: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Adds refers_to, refers_to_url and refers_to_date: the first capture of the same payload, NULL for itself.

    Payloads shorter than ``least_bytes`` are never revisits. The earliest
    date is first, then the smallest record id.
    """
    long = records.where(F.length("payload") >= least_bytes)
    firsts = long.groupBy("digest").agg(F.min(F.struct("date", "record_id", "url")).alias("first"),
                                        F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    firsts = written(firsts, "captures")
    few = firsts.count() <= SMALL_TABLE
    joined = records.join(F.broadcast(firsts) if few else firsts, "digest", "left")
    again = (F.length("payload") >= least_bytes) & (F.col("first.record_id") != F.col("record_id"))
    return joined.select(*records.columns, *[F.when(again, F.col(f"first.{c}")).alias(n) for c, n in (
        ("record_id", "refers_to"), ("url", "refers_to_url"), ("date", "refers_to_date"))])


def _warc_record(r: dict) -> bytes:
    revisit = r["refers_to"] is not None
    block = r["http_header"] if revisit else r["http_header"] + r["payload"]
    kind = "revisit" if revisit else "response" if r["http_header"] else "resource"
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<{r['record_id']}>"), ("WARC-Date", r["date"]),
              ("WARC-Target-URI", r["url"]), ("WARC-Payload-Digest", f"sha256:{r['digest']}"),
              ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
              # An extension field: a revisit leaves its payload out but still tells its size.
              ("Payload-Length", len(r["payload"])),
              ("Content-Type", "application/http; msgtype=response" if r["http_header"] else r["content_type"]),
              ("Content-Length", len(block))]
    if revisit:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{r['refers_to']}>"),
                   ("WARC-Refers-To-Target-URI", r["refers_to_url"]), ("WARC-Refers-To-Date", r["refers_to_date"])]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1, mtime=0)


def write_warc_files(records: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes marked records as gzipped WARC files, one per task, each record its own member; lists the files.

    Only files of finished tasks are listed, so a lost executor leaves at most an unlisted file.
    """
    folder = folder or shared_folder(records.sparkSession, "warc")

    def write(batches: Iterator) -> Iterator:
        import pyarrow as pa

        uri, sink, n = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for row in range(batch.num_rows):
                if sink is None:
                    store, path = open_storage(uri)
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    sink = store.open_output_stream(path, compression=None)
                sink.write(_warc_record(batch.slice(row, 1).to_pylist()[0]))
                n += 1
        if sink is not None:
            sink.close()
            yield pa.RecordBatch.from_pydict({"file": [uri], "records": [n]})

    return written(records.mapInArrow(write, "file string, records long"), "warc-files")


def warc_members(source) -> Iterator[bytes]:
    """The gzip members of a WARC file, one at a time."""
    inflate, out = zlib.decompressobj(31), io.BytesIO()
    while data := source.read(1 << 20):
        while data:
            out.write(inflate.decompress(data))
            data = inflate.unused_data
            if inflate.eof:
                yield out.getvalue()
                inflate, out = zlib.decompressobj(31), io.BytesIO()
    if out.tell():
        raise ValueError("the last record of the file is cut off")


def read_warc_files(files: DataFrame, payloads: bool = False) -> DataFrame:
    """Reads records back, checking each block against its digest; the payload itself only if asked for."""
    names = ["record_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "http_header", "payload"]

    def parse(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def batch_of(rows: list) -> pa.RecordBatch:
            types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                              names)

        for batch in batches:
            for uri in batch.column("file").to_pylist():
                store, path = open_storage(uri)
                rows = []
                with store.open_input_stream(path, compression=None) as source:
                    for member in warc_members(source):
                        head, _, rest = member.partition(b"\r\n\r\n")
                        f = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
                        block = rest[:int(f["Content-Length"])]
                        if f"sha256:{hashlib.sha256(block).hexdigest()}" != f["WARC-Block-Digest"]:
                            raise ValueError(f"{f['WARC-Record-ID']} does not match its digest")
                        http = f["Content-Type"].startswith("application/http")
                        header, gap, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
                        refers = f.get("WARC-Refers-To")
                        rows.append((f["WARC-Record-ID"][1:-1], f["WARC-Target-URI"], f["WARC-Type"],
                                     f["WARC-Payload-Digest"].removeprefix("sha256:"), int(f["Payload-Length"]),
                                     refers and refers[1:-1], header + gap, payload if payloads else None))
                        if len(rows) == 200:
                            yield batch_of(rows)
                            rows = []
                if rows:
                    yield batch_of(rows)

    tasks = files.sparkSession.sparkContext.defaultParallelism * 4
    return files.select("file").repartition(tasks, "file").mapInArrow(
        parse, "record_id string, url string, record_type string, payload_digest string, payload_bytes long, "
               "refers_to string, http_header binary, payload binary")


def convert_arc_files(files: DataFrame, folder: str | None = None) -> DataFrame:
    """Converts ARC files (path, content) to WARC files and lists those."""
    return write_warc_files(mark_revisits(read_arc_files(files)), folder)
