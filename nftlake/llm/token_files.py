"""Token-id files whose documents can be read one by one.

A file is a run of independent Zstandard frames, one per document, holding
its ids as little-endian unsigned integers (16 bits if the vocabulary
allows, else 32). Two skippable frames follow. The first lists the document
ids and the id width. The last is the standard Zstandard seek table: the
compressed and decompressed size and a checksum of every frame. A reader
fetches the tail of the file, then only the frames of the documents it
wants, and checks each against its checksum. Any Zstandard tool can also
decompress the file as a whole.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlake.llm.encoding import encoder, in_slices
from nftlake.llm.storage import open_storage, shared_folder, written

# Magic numbers of the Zstandard format: the two skippable frames and the end of a seek table.
_INDEX_FRAME = 0x184D2A50
_SEEK_FRAME = 0x184D2A5E
_SEEK_END = 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])


class TokenFileWriter:
    """Writes one file; ``sink`` is any writable binary stream."""

    def __init__(self, sink, width: int) -> None:
        import zstandard

        self.sink, self.width = sink, width
        self.pack = zstandard.ZstdCompressor(level=1).compress
        self.entries: list[tuple[int, int, int]] = []
        self.keys: list[int | None] = []

    def add(self, key: int | None, ids: np.ndarray) -> None:
        import xxhash

        raw = ids.astype(f"<u{self.width}").tobytes()
        frame = self.pack(raw)
        self.sink.write(frame)
        self.entries.append((len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.keys.append(key)

    def finish(self) -> None:
        known = np.array([k is not None for k in self.keys], "u1")
        keys = np.array([k or 0 for k in self.keys], "<i8")
        index = struct.pack("<BI", self.width, len(keys)) + known.tobytes() + keys.tobytes()
        self.sink.write(struct.pack("<II", _INDEX_FRAME, len(index)) + index)
        table = np.array([*self.entries, (len(index) + 8, 0, 0)], _ENTRY).tobytes()
        end = struct.pack("<IBI", len(self.entries) + 1, 0x80, _SEEK_END)
        self.sink.write(struct.pack("<II", _SEEK_FRAME, len(table) + len(end)) + table + end)


class TokenFileReader:
    """Reads documents by their place in a file; ``source`` is a seekable binary stream of ``size`` bytes."""

    def __init__(self, source, size: int) -> None:
        import zstandard

        self.source, self.unpack = source, zstandard.ZstdDecompressor().decompress
        frames, _, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != _SEEK_END:
            raise ValueError("the file has no seek table at its end")
        table = np.frombuffer(self._at(size - 9 - frames * _ENTRY.itemsize, frames * _ENTRY.itemsize), _ENTRY)
        self.entries = table[:-1]
        self.starts = np.concatenate([[0], np.cumsum(table["packed"].astype("i8"))])
        index = self._at(int(self.starts[-2]) + 8, int(table["packed"][-1]) - 8)
        self.width, n = struct.unpack_from("<BI", index)
        known, keys = np.frombuffer(index, "u1", n, 5), np.frombuffer(index, "<i8", n, 5 + n)
        self.keys = [int(k) if ok else None for k, ok in zip(keys, known, strict=True)]
        self.counts = self.entries["size"] // self.width

    def _at(self, start: int, n: int) -> bytes:
        self.source.seek(start)
        return self.source.read(n)

    def read(self, place: int) -> np.ndarray:
        """The ids of the document at ``place``, decompressing its frame alone."""
        import xxhash

        e = self.entries[place]
        raw = self.unpack(self._at(int(self.starts[place]), int(e["packed"])), max_output_size=int(e["size"]))
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != e["check"]:
            raise ValueError(f"frame {place} does not match its checksum")
        return np.frombuffer(raw, f"<u{self.width}").astype("<u4")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str | None = None, end_id: int = 2) -> DataFrame:
    """Encodes (doc_id, text) and writes the ids in ascending doc_id order, ``end_id`` after each document.

    Returns one row per file: file, first_doc, documents, start (ids in all
    files before it), n_tokens. NULL text counts as empty; a NULL doc_id
    sorts first; rows that share a doc_id stay separate, ordered by text.
    Other columns are ignored. Every attempt of a task writes a file of its
    own name and only files of finished tasks are listed, so a lost executor
    leaves at most an unlisted file.
    """
    spark = docs.sparkSession
    folder = folder or shared_folder(spark, "tokens")

    def write(batches: Iterator) -> Iterator:
        import pyarrow as pa

        enc, out, uri, first, total = encoder(tokenizer), None, f"{folder}/{uuid.uuid4().hex}.ids.zst", None, 0
        width = 2 if max(enc.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        for batch in batches:
            for part in in_slices(batch, characters=1_000_000):
                if out is None and part.num_rows:
                    store, path = open_storage(uri)
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    sink = store.open_output_stream(path, compression=None)
                    out, first = TokenFileWriter(sink, width), part.column("doc_id")[0].as_py()
                texts = enc.encode(part.column("text").to_pylist())
                for key, raw in zip(part.column("doc_id").to_pylist(), texts, strict=True):
                    ids = np.append(np.frombuffer(raw, "<u4"), np.uint32(end_id))
                    out.add(key, ids)
                    total += len(ids)
        if out is not None:
            out.finish()
            sink.close()
            yield pa.RecordBatch.from_pydict(
                {"file": [uri], "first_doc": pa.array([first], pa.int64()), "documents": [len(out.keys)],
                 "n_tokens": [total]})

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = written(ordered.mapInArrow(write, "file string, first_doc long, documents long, n_tokens long"), "files")
    # One row per file: a short list however large the corpus.
    rows, start, listed = files.collect(), 0, []
    for r in sorted(rows, key=lambda r: (r.first_doc is not None, r.first_doc)):
        listed.append((r.file, r.first_doc, r.documents, start, r.n_tokens))
        start += r.n_tokens
    return spark.createDataFrame(listed, "file string, first_doc long, documents long, start long, n_tokens long")


def read_token_files(files: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """Reads listed files back: doc_id, start (ids of all documents before it), ids.

    With ``doc_ids``, only the frames of those documents are fetched.
    """
    wanted = None if doc_ids is None else set(doc_ids)

    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for uri, base in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                store, path = open_storage(uri)
                with store.open_input_file(path) as f:
                    r = TokenFileReader(f, f.size())
                    starts = base + np.concatenate([[0], np.cumsum(r.counts.astype("i8"))])
                    places = [i for i, k in enumerate(r.keys) if wanted is None or k in wanted]
                    for at in range(0, len(places), 500):
                        some = places[at:at + 500]
                        yield pa.RecordBatch.from_arrays([
                            pa.array([r.keys[i] for i in some], pa.int64()),
                            pa.array([int(starts[i]) for i in some], pa.int64()),
                            pa.array([r.read(i).tobytes() for i in some], pa.binary())], ["doc_id", "start", "ids"])

    return files.select("file", "start").repartition(files.sparkSession.sparkContext.defaultParallelism * 4,
                                                     "file").mapInArrow(read, "doc_id long, start long, ids binary")


def token_file_digest(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Writes the token files of ``docs`` and reports, from the files, where each document lies and its checksum."""
    back = read_token_files(write_token_files(docs, tokenizer))
    return back.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def crc32_of(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4").tobytes())
