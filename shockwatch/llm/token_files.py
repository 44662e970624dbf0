"""Token ids in Arrow stream files with random access.

A file holds equal-length sequences: ``ids``, a fixed-size list of token ids,
and ``mask``, which is false on padding.  Documents follow each other in id
order without gaps, and only a file's last sequence is padded.  All record
batches but the last hold equally many sequences and so take up equally many
bytes: a reader computes where a sequence lies and maps it without copying.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shockwatch.llm.common import text_slices, work_folder, written
from shockwatch.llm.shared_files import new_file, open_file
from shockwatch.llm.tokens import TEXT_AT_ONCE, encoder

SEQUENCE = 2048
SEQUENCES_PER_BATCH = 128
INDEX = "doc_id {id}, file string, file_start bigint, n_tokens bigint"


class TokenFileWriter:
    """Appends ids to one file of equal-length sequences."""

    def __init__(self, out, vocabulary: int, sequence: int = SEQUENCE, per_batch: int = SEQUENCES_PER_BATCH):
        self.dtype = np.dtype(np.uint16 if vocabulary <= 1 << 16 else np.uint32)
        self.sequence, self.per_batch, self.held, self.total = sequence, per_batch, [], 0
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(self.dtype), sequence),
                                 "mask": pa.list_(pa.bool_(), sequence)})
        self.writer, self.waiting = pa.ipc.new_stream(out, self.schema), 0

    def add(self, ids: np.ndarray) -> int:
        """Append ids; returns how many stood before them."""
        start = self.total
        self.held.append(ids.astype(self.dtype))
        self.total, self.waiting = self.total + len(ids), self.waiting + len(ids)
        if self.waiting >= (full := self.sequence * self.per_batch):
            data = np.concatenate(self.held)
            for at in range(0, len(data) - full + 1, full):
                self._write(data[at: at + full], full)
            self.held = [data[len(data) - len(data) % full:]]
            self.waiting = len(self.held[0])
        return start

    def _write(self, data: np.ndarray, filled: int) -> None:
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.sequence)
                   for x in (data, np.arange(len(data)) < filled)]
        self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def finish(self) -> None:
        if self.waiting:
            data = np.concatenate(self.held)
            self._write(np.pad(data, (0, -len(data) % self.sequence)), len(data))
        self.writer.close()


class TokenFile:
    """Random access to a token file: sequences by number, ids by position."""

    def __init__(self, uri: str):
        self.file = open_file(uri)
        self.schema = pa.ipc.read_schema(self.file)
        self.start, self.sequence = self.file.tell(), self.schema.field("ids").type.list_size
        first = self._batch_at(self.start)
        self.per_batch, self.step = len(first), self.file.tell() - self.start
        self.batches = {0: first}

    def _batch_at(self, position: int) -> pa.RecordBatch:
        self.file.seek(position)
        return pa.ipc.read_record_batch(pa.ipc.read_message(self.file), self.schema)

    def _batch(self, number: int) -> pa.RecordBatch:
        if number not in self.batches:
            self.batches = {number: self._batch_at(self.start + number * self.step)}
        return self.batches[number]

    def __getitem__(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence; the ids are a view of the file."""
        batch = self._batch(number // self.per_batch).slice(number % self.per_batch, 1)
        return batch["ids"].flatten().to_numpy(), batch["mask"].flatten().to_numpy(zero_copy_only=False)

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` on."""
        parts, span = [], self.per_batch * self.sequence
        while count:
            inside = start % span
            part = self._batch(start // span)["ids"].flatten().to_numpy()[inside: inside + count]
            if not len(part):
                raise IndexError("the file ends before these ids")
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate([*parts, np.empty(0, np.uint16)])


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, sequence: int = SEQUENCE) -> DataFrame:
    """Encode whole texts and write them in ascending doc_id order; returns the index of documents.

    The index has ``doc_id, file, file_start, n_tokens, start``, where
    ``start`` counts the ids of all documents before this one.  Every text ends
    with the end id; a null text is empty and has that id alone.  A null doc_id
    comes first; rows that repeat a doc_id follow each other.  Other columns
    are ignored.  An empty table gives no file and an empty index.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        file, encode, rows = f"{folder}/tokens-{first['task'].iat[0]:05d}.arrows", encoder(tokenizer), []
        with new_file(file) as out:
            writer, batch = TokenFileWriter(out, encode.tokenizer.get_vocab_size(), sequence), first
            while batch is not None:
                for part in text_slices(batch, TEXT_AT_ONCE):
                    rows += [(doc, writer.add(ids), len(ids))
                             for doc, ids in zip(part["doc_id"], encode.encode(part["text"].tolist()))]
                batch = next(batches, None)
            writer.finish()
        yield pd.DataFrame(rows, columns=["doc_id", "file_start", "n_tokens"]).assign(file=file)[
            ["doc_id", "file", "file_start", "n_tokens"]]

    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")).withColumn("task", F.spark_partition_id()))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    index = written(ordered.mapInPandas(write, INDEX.format(id=id_type)), "token-index")
    # One row per file.
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("held")).select("file", F.coalesce(F.sum("held").over(
        Window.partitionBy(F.lit(0)).orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return index.join(files, "file").withColumn("start", F.col("before") + F.col("file_start")).drop("before")


def read_checksums(index: DataFrame) -> DataFrame:
    """Read every document's ids back: ``doc_id, start, n_tokens, ids_crc32`` (of little-endian 32-bit ids)."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, file = None, None
        for batch in batches:
            sums = []
            for uri, start, count in zip(batch["file"], batch["file_start"], batch["n_tokens"]):
                if uri != name:
                    name, file = uri, TokenFile(uri)
                sums.append(zlib.crc32(file.ids(start, count).astype("<u4").tobytes()))
            yield batch[["doc_id", "start", "n_tokens"]].assign(ids_crc32=np.array(sums, np.int64))

    id_type = index.schema["doc_id"].dataType.simpleString()
    return index.mapInPandas(read, f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")


def round_trip(docs: DataFrame, tokenizer: str, folder: str | None = None) -> DataFrame:
    """Write ``docs`` to token files in a shared folder and read every document back."""
    return read_checksums(write_token_files(docs, tokenizer, folder or work_folder(docs.sparkSession, "tokens")))
