"""Token-id files: one array of ids with compact document boundaries.

A data set is a folder of files in ascending order of document key. A file holds

    ids of all its documents, one after the other, as unsigned 16 or 32-bit integers
    document ends, Elias-Fano coded, with select structures
    document keys minus the smallest, Elias-Fano coded
    a fixed-size footer: sizes of the parts, smallest key, rows without a key, id width

and ``manifest`` (Parquet) names the files that belong to the data set with their sizes, so
files left by a failed task are never read.

Defined results: a null text is an empty document (only the end id, if there is one); rows
without a key come first; repeated keys each keep a document; an empty table gives a data
set without documents.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from canopy.llm import elias_fano
from canopy.llm.files import open_store
from canopy.llm.tokens import encode, tokenizer_path
from canopy.session import ship_package

_FOOTER = "<QQQqQB7x"
_MANIFEST = "part long, file string, docs long, tokens long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, *,
                      key: str = "doc_id", text: str = "text", end_id: int | None = 2,
                      width: int = 2) -> None:
    """Write every whole text's ids below ``folder``, a new folder all executors reach.

    ``width`` is the bytes an id takes; ids too large for it raise an error.
    """
    path = tokenizer_path(tokenizer)
    ship_package(docs.sparkSession)
    end = b"" if end_id is None else struct.pack("<I", end_id)
    kind = {2: "<u2", 4: "<u4"}[width]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, root = open_store(folder)
        store.create_dir(root)
        name = f"ids-{part:06d}-{uuid.uuid4().hex}.bin"
        keys, sizes, without_key = [], [], 0
        with store.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                for k, t in zip(batch["k"].to_pylist(), batch["t"]):
                    ids = np.frombuffer(encode(t.as_py(), path) + end, "<u4")
                    if width == 2 and len(ids) and ids.max() > 0xFFFF:
                        raise ValueError("an id does not fit 2 bytes: use width=4")
                    out.write(ids.astype(kind).tobytes())
                    sizes.append(len(ids))
                    if k is None:
                        without_key += 1
                    else:
                        keys.append(k)
            low = keys[0] if keys else 0
            ends = elias_fano.encode(np.cumsum(sizes, dtype=np.int64))
            coded = elias_fano.encode(np.array(keys, np.int64) - low)
            out.write(ends)
            out.write(coded)
            out.write(struct.pack(_FOOTER, sum(sizes), len(ends), len(coded), low, without_key, width))
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "file": [name], "docs": [len(sizes)], "tokens": [sum(sizes)]})

    rows = docs.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"))
    (rows.repartitionByRange(F.col("k").asc_nulls_first())
     .sortWithinPartitions(F.col("k").asc_nulls_first(), "t")
     .mapInArrow(write, _MANIFEST).write.parquet(os.path.join(folder, "manifest")))


class TokenFile:
    """One file of a data set; reads any document without decoding the boundaries of others."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        self.source = store.open_input_file(path)
        size = self.source.size()
        n_ids, n_ends, n_keys, self.low, self.without_key, self.width = struct.unpack(
            _FOOTER, self.source.read_at(struct.calcsize(_FOOTER), size - struct.calcsize(_FOOTER)))
        at = n_ids * self.width
        self.ends = elias_fano.Sequence(self.source.read_at(n_ends, at))
        self.keys = elias_fano.Sequence(self.source.read_at(n_keys, at + n_ends))

    def __len__(self) -> int:
        return len(self.ends)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the file."""
        raw = self.source.read_at((end - start) * self.width, start * self.width)
        return np.frombuffer(raw, f"<u{self.width}").astype("<u4")

    def document(self, i: int) -> tuple[int | None, np.ndarray]:
        """Key and ids of the i-th document."""
        key = self.keys.select(i - self.without_key) + self.low if i >= self.without_key else None
        return key, self.ids(self.ends.select(i - 1) if i else 0, self.ends.select(i))


def read_token_files(spark: SparkSession, folder: str, block: int = 512) -> DataFrame:
    """Every document: key, ids before it in the data set, and its ids (32-bit, little-endian)."""
    ship_package(spark)
    manifest = spark.read.parquet(os.path.join(folder, "manifest"))  # a row for each file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, base in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                file = TokenFile(f"{folder}/{name}")
                bounds = np.concatenate([[0], file.ends.all()])
                keys = [None] * file.without_key + (file.keys.all() + file.low).tolist()
                for i in range(0, len(file), block):
                    cut = bounds[i:i + block + 1]
                    ids = file.ids(cut[0], cut[-1])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[i:i + block], pa.int64()), pa.array(cut[:-1] + base, pa.int64()),
                        pa.array(np.diff(cut), pa.int64()),
                        pa.array([ids[a - cut[0]:b - cut[0]].tobytes() for a, b in zip(cut, cut[1:])],
                                 pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return (files.select("file", "start").repartition(max(manifest.count(), 1))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
