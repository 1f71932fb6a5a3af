"""Token ids of a corpus as compressed binary packs with random access.

Documents are stored in ascending order of ``doc_id``. Each one's ids, as
little-endian unsigned 32-bit integers, form one zstandard frame; all frames
share a dictionary trained on such arrays, which is what makes short documents
small. Frames are joined into packs of some megabytes, and an offset index in
each pack leads to a single document without reading its neighbours.

A folder holds two Parquet tables: ``packs`` (``part``, ``pack``, ``first_token``,
``doc_ids``, ``offsets``, ``n_tokens``, ``dictionary_hash``, ``frames``) and
``dictionary`` (``hash``, ``content``).
"""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END_ID = 1
PACK_BYTES = 4 << 20
# Documents, at most, and characters of each that the dictionary is trained on.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 1_000, 4_000
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
CACHED = 700_000
# Between a letter or digit and punctuation next to it. Apostrophes stay: they
# can be part of a word.
BOUNDARY = re.compile(r"(?<=[^\W_])(?=[!-&(-/:-@\[-`{-~])|(?<=[!-&(-/:-@\[-`{-~])(?=[^\W_])")

PACKS = (
    "part int, pack int, first_token long, doc_ids array<long>, offsets array<long>, n_tokens array<long>, "
    "dictionary_hash string, frames binary"
)


class Known(dict):
    """What ``make`` returns for each key, kept for the first ``CACHED`` keys.

    In running text these are mostly the frequent ones."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make = make

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if len(self) < CACHED:
            self[key] = value
        return value


class Encoder:
    """Token ids of whole texts, with each distinct word encoded once.

    For tokenizers that ignore the case of A-Z and never join characters across
    white space or from a word to punctuation after it: a text's ids are then
    those of its pieces in turn. A word that the tokenizer normalises is not cut: a
    letter can turn into two characters, the last of which goes with the
    punctuation. A text with a special token's name in any case
    is encoded whole, and so is one with a character that only Python takes for
    white space. Words of a-z alone, which are most, go straight to the tokenizer's
    model if its other steps leave them alone."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.whole = [*(t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()), *"\x1c\x1d\x1e\x1f"]
        steps = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.normalize = steps[0].normalize_str if steps[0] else str
        self.split = steps[1].pre_tokenize_str if steps[1] else lambda text: [(text, None)]
        self.tokenize, letters = self.tokenizer.model.tokenize, "abcdefghijklmnopqrstuvwxyz"
        # whether a word of a-z reaches the model as it is
        self.direct = [part for part, _ in self.split(self.normalize(letters))] == [letters]
        self.pieces = Known(self._encode_piece)
        self.words = Known(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        if word.isalpha():
            return self.pieces[word]
        parts = BOUNDARY.split(word)
        if len(parts) > 1 and not word.isascii() and self.normalize(word) != word:
            parts = [word]
        return b"".join(map(self.pieces.__getitem__, parts))

    def _encode_piece(self, piece: str) -> bytes:
        """The tokenizer's steps one by one, which is cheaper for a word than a whole call."""
        if self.direct and piece.isascii() and piece.isalpha():
            ids = [token.id for token in self.tokenize(piece)]
        else:
            ids = [token.id for part, _ in self.split(self.normalize(piece)) for token in self.tokenize(part)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode(self, text: str) -> bytes:
        return struct.pack(f"<{len(ids := self.tokenizer.encode(text, add_special_tokens=False).ids)}I", *ids)

    def __call__(self, text: str | None) -> bytes:
        lower = (text or "").encode().lower().decode()
        if any(s in lower for s in self.whole):
            return self._encode(text)
        return b"".join(map(self.words.__getitem__, lower.split()))


def _definition(spark: SparkSession, path: str) -> str:
    """The tokenizer's file, read where the driver runs; tasks get its text."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def train_dictionary(documents: DataFrame, tokenizer: str) -> bytes:
    """A zstandard dictionary from the id arrays of a bounded sample of documents.

    Empty if the sample is too small to train on; frames then do without."""
    import zstandard

    chosen = documents.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS)
    sample = documents.join(F.broadcast(chosen), "doc_id").select(F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    arrays = list(map(Encoder(tokenizer), (r["text"] for r in sample.limit(2 * SAMPLE_DOCUMENTS).collect())))
    if sum(map(len, arrays)) < 8 * DICTIONARY_BYTES:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:  # samples too few or too alike
        return b""


def write(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> str:
    """Write the token ids of ``documents`` below ``folder``, a new one, and return it.

    Each document is its text's ids and ``end_id``; a null or empty text is
    ``end_id`` alone. Rows are ordered by ``doc_id``, nulls first; rows that
    repeat an id are all written.
    """
    spark = documents.sparkSession
    definition = _definition(spark, tokenizer_path)
    content = train_dictionary(documents, definition)
    digest = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(digest, bytearray(content))], "hash string, content binary").coalesce(1).write.parquet(f"{folder}/dictionary")
    # a Python worker keeps a broadcast value, and with it the encoder and its words
    shared = spark.sparkContext.broadcast({"definition": definition, "content": content})
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyspark import TaskContext

        encode = shared.value.setdefault("encoder", None) or Encoder(shared.value["definition"])
        shared.value["encoder"], content = encode, shared.value["content"]
        trained = zstandard.ZstdCompressionDict(content) if content else None
        compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=trained, write_content_size=True).compress
        part, number, first = TaskContext.get().partitionId(), 0, 0
        ids, frames, counts = [], [], []

        def row() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])]).astype(np.int64)
            values = [part, number, first, ids, offsets, counts, digest, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        long = pa.int64()
        types = [pa.int32(), pa.int32(), long, pa.list_(long), pa.list_(long), pa.list_(long), pa.string(), pa.binary()]
        names = [c.split()[0] for c in PACKS.split(", ")]
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                encoded = encode(text.as_py())
                frames.append(compress(encoded + end))
                ids.append(doc_id)
                counts.append(len(encoded) // 4 + 1)
                size += len(frames[-1])
                if size >= PACK_BYTES:
                    yield row()
                    number, first, size = number + 1, first + sum(counts), 0
                    ids, frames, counts = [], [], []
        if ids:
            yield row()

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, PACKS).write.parquet(f"{folder}/packs")
    return folder


def read(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in ``folder``,
    from its decompressed ids; ``start`` counts the ids of all documents before it."""
    stored = {r["hash"]: bytes(r["content"]) for r in spark.read.parquet(f"{folder}/dictionary").collect()}
    packs = spark.read.schema(PACKS).parquet(f"{folder}/packs")
    own = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    # one row for each written part, not for each document or pack
    parts = packs.select("part", own.alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = packs.join(F.broadcast(parts.select("part", before.alias("before"))), "part")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        readers = {
            h: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(c) if c else None) for h, c in stored.items()
        }
        for batch in batches:
            for row in batch.to_pylist():
                frames, offsets = memoryview(row["frames"]), row["offsets"]
                decompress = readers[row["dictionary_hash"]].decompress
                contents = (decompress(frames[a:b]) for a, b in zip(offsets, offsets[1:]))
                sizes, sums = zip(*((len(c) // 4, zlib.crc32(c)) for c in contents))
                starts = row["before"] + row["first_token"] + np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    columns = placed.select("before", "first_token", "doc_ids", "offsets", "dictionary_hash", "frames")
    return columns.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_ids(spark: SparkSession, folder: str, doc_id: int) -> list[int]:
    """The token ids of one document: only its own frame is decompressed."""
    import zstandard

    place = F.array_position("doc_ids", F.lit(doc_id))
    found = (
        spark.read.schema(PACKS).parquet(f"{folder}/packs")
        .where(place > 0)
        .select("dictionary_hash", F.element_at("offsets", place.cast("int")).alias("a"), F.element_at("offsets", (place + 1).cast("int")).alias("b"), "frames")
        .select("dictionary_hash", F.expr("substring(frames, int(a) + 1, int(b - a))").alias("frame"))
        .first()
    )
    if found is None:
        raise KeyError(doc_id)
    content = bytes(spark.read.parquet(f"{folder}/dictionary").where(F.col("hash") == found["dictionary_hash"]).first()["content"])
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content) if content else None)
    return np.frombuffer(reader.decompress(bytes(found["frame"])), "<u4").tolist()
