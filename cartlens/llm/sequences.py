"""Training sequences of equal length as Arrow files, with random access to them.

Documents are tokenised in the order of their ids and their ids run on without gaps
from one to the next, each closed by an end id. A task takes a range of documents and
writes one Arrow IPC file. Its record batches have two columns of fixed-size lists:
``ids``, of 16 bits if the vocabulary allows, and ``mask``, which is false for the padding
behind the file's last id. All batches but the last hold the same number of sequences, so
a reader finds the n-th sequence, or any stretch of ids, without reading what is before
it, and on a local disk without copying.

An index, one row per document, tells each one's file and place. Files are named anew by
each attempt of a task and only those of successful attempts are in the index, so lost
executors leave unused files but no wrong ones.

Null texts count as empty: they have only their end id. Rows without an id come first.
Rows that repeat an id follow each other.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from cartlens.llm.batches import each_text
from cartlens.llm.bpe import byte_letters
from cartlens.operators.lineage import cut_lineage

SEQUENCE = 2048
#: Sequences in a record batch, and so in memory at one time.
PER_BATCH = 64
#: Words that a task remembers with their ids; further ones are encoded each time.
REMEMBERED = 1_500_000


class WordIds(dict[bytes, bytes]):
    """The packed ids (unsigned 32-bit, little end first) of words, found when first asked for.

    For a tokenizer that drops white space, lower-cases and splits letters from other
    signs, as the word-level files do: their words can be encoded one by one, and once.
    """

    def __init__(self, source: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task on every core
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = dict(enumerate(byte_letters()))
        self.largest_id = max(self.tokenizer.get_vocab().values())

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        stem = text.rstrip(".,")
        # Some letters end in a combining mark once normalised, which joins what follows.
        if stem != text and normalize("NFC", stem.lower())[-1:].isalpha():
            ids = self[stem.encode()] + self[text[len(stem) :].encode()]
        else:
            ids = array("I", self._encode(text)).tobytes()
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def _encode(self, text: str) -> list[int]:
        lowered = text.lower()
        # Lower-casing of a final sigma depends on its place, in Python alone.
        if lowered.isalpha() and is_normalized("NFC", text) and "\u03a3" not in text:
            # A word of letters alone passes all steps before the model whole.
            spelled = lowered.encode().decode("latin1").translate(self.letters)
            return [token.id for token in self.model.tokenize(spelled)]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))


@lru_cache(2)
def word_ids(source: str) -> WordIds:
    return WordIds(source)


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them as one Arrow file."""

    def __init__(self, sink: pa.NativeFile, length: int, largest_id: int):
        self.length = length
        self.kind = np.uint16 if largest_id < 1 << 16 else np.uint32
        lists = pa.list_(pa.from_numpy_dtype(self.kind), length), pa.list_(pa.bool_(), length)
        self.schema = pa.schema(list(zip(("ids", "mask"), lists)))
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[bytes] = []
        self.held = 0

    def add(self, packed: bytes) -> None:
        """Append ids, packed as unsigned 32-bit integers; full batches are written."""
        self.waiting.append(packed)
        self.held += len(packed) // 4
        size = self.length * PER_BATCH
        if self.held >= size:
            ids = np.frombuffer(b"".join(self.waiting), "<u4")
            full = len(ids) // size * size
            for start in range(0, full, size):
                self._batch(ids[start : start + size], size)
            self.waiting, self.held = [ids[full:].tobytes()], len(ids) - full

    def _batch(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        lists = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), self.length)
            for values in (ids.astype(self.kind), mask)
        ]
        self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        if self.held:
            ids = np.frombuffer(b"".join(self.waiting), "<u4")
            self._batch(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.file.close()


class SequenceFile:
    """Random access to the sequences and ids of one file."""

    def __init__(self, folder: str, name: str):
        system, path = storage(folder)
        path = f"{path}/{name}"
        local = isinstance(system, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else system.open_input_file(path))
        self.length = self.file.schema.field("ids").type.list_size

    def sequence(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of the n-th sequence."""
        batch = self.file.get_batch(n // PER_BATCH)
        return tuple(batch[c][n % PER_BATCH].values.to_numpy(zero_copy_only=False) for c in ("ids", "mask"))

    def ids(self, first: int, count: int) -> np.ndarray:
        """``count`` ids from the ``first`` one on."""
        size = self.length * PER_BATCH
        parts = []
        while count:
            skip = first % size
            part = self.file.get_batch(first // size)["ids"].flatten().to_numpy()[skip : skip + count]
            parts.append(part)
            first, count = first + len(part), count - len(part)
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def write_sequences(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = SEQUENCE,
) -> DataFrame:
    """Write the files and return their index: (doc_id, shard, file, first, n_tokens, start).

    ``tokenizer`` is the path of a ``tokenizers`` file, read here and sent to the tasks.
    ``folder`` is one that all executors share. ``first`` is a document's first id in
    its file, and ``start`` counts the ids of all documents before it.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        source = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex}.arrow"
        words = word_ids(source.value)
        system, path = storage(folder)
        system.create_dir(path, recursive=True)
        end = end_id.to_bytes(4, "little")
        first = 0
        with system.open_output_stream(f"{path}/{name}") as sink:
            writer = SequenceWriter(sink, length, max(end_id, words.largest_id))
            for batch in batches:
                counts = []
                for text in each_text(batch.column(1)):
                    ids = words.encode(text) + end
                    writer.add(ids)
                    counts.append(len(ids) // 4)
                ends = first + np.cumsum(counts, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array([shard] * len(counts), pa.int32()),
                        pa.array([name] * len(counts), pa.string()),
                        pa.array(ends - counts, pa.int64()),
                        pa.array(counts, pa.int64()),
                    ],
                    ["doc_id", "shard", "file", "first", "n_tokens"],
                )
                first = int(ends[-1]) if counts else first
            writer.close()

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = rows.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    fields = [
        T.StructField("doc_id", rows.schema["doc_id"].dataType),
        T.StructField("shard", T.IntegerType()),
        T.StructField("file", T.StringType()),
        T.StructField("first", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
    ]
    index = cut_lineage(in_order.mapInArrow(write, T.StructType(fields)))
    # One row per file, so one task can add up the sizes.
    before = W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    sizes = index.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    starts = sizes.select("shard", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    return index.join(starts, "shard").select(
        "doc_id", "shard", "file", "first", "n_tokens", (F.col("before") + F.col("first")).alias("start")
    )


def stored_ids(folder: str, file: Column | str, first: Column | str, count: Column | str) -> Column:
    """Packed ids read from the files, for columns of an index."""

    @F.arrow_udf(T.BinaryType())
    def read(names: pa.Array, firsts: pa.Array, counts: pa.Array) -> pa.Array:
        opened: dict[str, SequenceFile] = {}
        ids = []
        for name, at, size in zip(names.to_pylist(), firsts.to_pylist(), counts.to_pylist()):
            if name not in opened:
                opened = {name: SequenceFile(folder, name)}
            ids.append(opened[name].ids(at, size).astype("<u4").tobytes())
        return pa.array(ids, pa.binary())

    return read(file, first, count)
