"""Token ids in flat binary files that training jobs map into memory.

A corpus is a folder with three files per part, in ascending key order:

* ``part-00000.ids``: token ids end to end, unsigned little-endian integers of
  2 bytes (4 if the vocabulary needs them);
* ``part-00000.offsets``: for each text the position of its first id within the
  whole corpus, and the end of the part, as 64-bit integers;
* ``part-00000.keys``: the keys of the texts, as an Arrow file.

Each part is first written with offsets from 0; the prefix sums of all parts'
lengths then give the bases that are stored in ``parts``, a small Arrow table.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from txnscope.llm import texts

END_ID = 2
# Pieces and their ids that a worker remembers; beyond either bound it starts afresh.
CACHED_PIECES = 1_000_000
CACHED_IDS = 8_000_000
# White space outside ASCII in UTF-8; texts with any of it are encoded whole.
_WIDE_SPACES = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_PART = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("name", T.StringType()), T.StructField("texts", T.LongType()), T.StructField("ids", T.LongType())])


class PieceEncoder:
    """Encodes texts by byte-level BPE, each distinct piece once.

    Such a tokenizer never joins a character other than white space with a following
    single space, so a text can be cut before every space between two words.  Words
    repeat, so most pieces are found among those encoded before.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.place = np.zeros(0, dtype=np.int64)
        self.bounds, self.ids = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint32)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.fromiter((i for x in found for i in x), dtype=np.uint32, count=int(lengths.sum())), lengths

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        ids, lengths = self._encode(pieces)
        place = np.arange(len(keys)) + len(self.known)
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, ids])
        known, places = np.concatenate([self.known, keys]), np.concatenate([self.place, place])
        order = np.argsort(known)
        self.known, self.place = known[order], places[order]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text starts (one more at the end)."""
        data, offsets = texts.utf8(column)
        raw = data.tobytes()
        spaced = ~texts.NOT_SPACE[data]
        cut = data == 0x20
        cut[:1] = cut[-1:] = False
        cut[1:-1] &= ~spaced[:-2] & ~spaced[2:]
        wide = [found.start() for found in _WIDE_SPACES.finditer(raw)]
        for row in np.unique(np.searchsorted(offsets, wide, side="right") - 1):
            cut[offsets[row]: offsets[row + 1]] = False
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        cut[inner] = True
        starts = np.flatnonzero(cut)
        if len(data):
            starts = np.concatenate([[0], starts])
        ends = np.append(starts[1:], len(data))[: len(starts)]
        keys = texts.word_keys(data, starts, ends)
        distinct, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.known) > CACHED_PIECES or len(self.ids) > CACHED_IDS:
            self.forget()
        at = np.searchsorted(self.known, distinct)
        fresh = np.ones(len(distinct), dtype=bool)
        inside = at < len(self.known)
        fresh[inside] = self.known[at[inside]] != distinct[inside]
        if fresh.any():
            pick = first[fresh]
            self._learn(distinct[fresh], [raw[a:b].decode() for a, b in zip(starts[pick].tolist(), ends[pick].tolist())])
            at = np.searchsorted(self.known, distinct)
        place = self.place[at][inverse]
        taken, source = texts.spread(self.bounds[place], self.bounds[place + 1])
        total = np.concatenate([[0], np.cumsum(self.bounds[place + 1] - self.bounds[place])])
        return self.ids[taken], total[np.searchsorted(starts, offsets)]


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker, so that later tasks find the pieces of earlier ones."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def _with_ends(ids: np.ndarray, first: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    out = np.full(len(ids) + len(first) - 1, end_id, dtype=ids.dtype)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    out[np.arange(len(ids)) + row] = ids
    return out, first + np.arange(len(first))


def _write_part(folder: str, tokenizer: str, key: str, text: str, end_id: int, wide: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        # Each attempt writes files of its own; only those of the attempt that ends well are listed.
        name = f"part-{part:05d}-{uuid.uuid4().hex[:8]}"
        store, base = fs.FileSystem.from_uri(folder)
        encoder, lengths, keys, total = _encoder(tokenizer), [], [], 0
        with store.open_output_stream(f"{base}/{name}.ids") as out:
            for batch in texts.slices(batches, text):
                ids, first = _with_ends(*encoder.encode(batch.column(text)), end_id)
                out.write(ids.astype("<u4" if wide else "<u2").tobytes())
                lengths.append(np.diff(first))
                keys.append(batch.select([key]))
                total += len(ids)
        if keys:
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
            with store.open_output_stream(f"{base}/{name}.offsets") as out:
                out.write(offsets.astype("<i8").tobytes())
            with store.open_output_stream(f"{base}/{name}.keys") as out, pa.ipc.new_file(out, keys[0].schema) as writer:
                for batch in keys:
                    writer.write_batch(batch)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "name": [name], "texts": pa.array([len(offsets) - 1], pa.int64()), "ids": pa.array([total], pa.int64())})
    return run


def as_uri(folder: str) -> str:
    return folder if "://" in folder else folder.replace("file:", "file://", 1) if folder.startswith("file:") else f"file://{folder}"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode all texts in ascending ``key`` order into ``folder``; returns its parts with their bases.

    ``folder`` must be new, and in a file system that every executor reaches.
    ``end_id`` follows each text.  Null and empty texts are stored as the end id
    alone; null keys come first; rows with equal keys stand together, ordered by
    text; an empty table gives no parts.
    """
    spark = docs.sparkSession
    from tokenizers import Tokenizer

    wide = max(end_id, Tokenizer.from_file(tokenizer).get_vocab_size(with_added_tokens=True) - 1) > 0xFFFF
    folder = as_uri(folder)
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base)
    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key", "text")
    parts = ordered.mapInArrow(_write_part(folder, tokenizer, "key", "text", end_id, wide), _PART).toArrow().sort_by("part")
    lengths = parts["ids"].to_numpy()
    parts = parts.append_column("base", pa.array(np.cumsum(lengths) - lengths, pa.int64()))
    parts = parts.append_column("id_bytes", pa.array(np.full(len(parts), 4 if wide else 2), pa.int32()))
    parts = parts.append_column("key_type", pa.array([docs.schema[key].dataType.simpleString()] * len(parts), pa.string()))
    with store.open_output_stream(f"{base}/parts") as out, pa.ipc.new_file(out, parts.schema) as writer:
        writer.write_table(parts)
    return read_parts(spark, folder)


def read_parts(spark: SparkSession, folder: str) -> DataFrame:
    """The parts of a corpus: part, name, texts, ids, base, id_bytes, key_type."""
    store, base = fs.FileSystem.from_uri(as_uri(folder))
    with store.open_input_file(f"{base}/parts") as source:
        table = pa.ipc.open_file(source).read_all()
    schema = "part int, name string, texts long, ids long, base long, id_bytes int, key_type string"
    return spark.createDataFrame(table.to_pylist(), schema)


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file of numbers, mapped into memory if it is local."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r") if os.path.getsize(path) else np.zeros(0, dtype=kind)
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read(), dtype=kind)


def _read_part(folder: str, with_ids: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            path = f"{base}/{part['name']}"
            ids = _mapped(store, f"{path}.ids", f"<u{part['id_bytes']}")
            offsets = _mapped(store, f"{path}.offsets", "<i8")
            with store.open_input_file(f"{path}.keys") as source:
                keys = pa.ipc.open_file(source)
                at = 0
                for n in range(keys.num_record_batches):
                    key = keys.get_batch(n).column(0)
                    bounds = offsets[at: at + len(key) + 1].tolist()
                    at += len(key)
                    rows = [ids[a:b].astype("<u4") for a, b in zip(bounds, bounds[1:])]
                    columns = [key, pa.array(np.array(bounds[:-1], dtype=np.int64) + part["base"]), pa.array(np.diff(bounds), pa.int64()),
                               pa.array([zlib.crc32(r) for r in rows], pa.int64())]
                    names = ["key", "start", "n_tokens", "ids_crc32"]
                    if with_ids:
                        columns.append(pa.array(rows, pa.list_(pa.int64())))
                        names.append("ids")
                    yield pa.RecordBatch.from_arrays(columns, names=names)
    return run


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """One row per text of a corpus: key, start, n_tokens (with the end id), ids_crc32 and, if asked, ids.

    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers.
    """
    parts = read_parts(spark, folder)
    first = parts.first()
    schema = f"key {first['key_type'] if first else 'bigint'}, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    dealt = parts.repartition(max(1, parts.count()), "part")
    return dealt.mapInArrow(_read_part(as_uri(folder), with_ids), schema).withColumnRenamed("key", key)
