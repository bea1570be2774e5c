"""Token ids of a corpus in compressed files that answer questions without being unpacked.

Each file holds the ids of consecutive documents as a wavelet matrix: one plane of bits per binary digit, highest
first, where every plane lists the tokens with a 0 in the plane before ahead of those with a 1.  Counting the ones
before a place (rank) and finding the n-th one (select) lead from plane to plane, so a file gives the token at any
place, the number of a token's occurrences, and where they are.

Files are written by tasks under names of their own and listed in a table of the successful attempts only, so a
repeated task leaves no document twice.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridegrid.llm import words
from ridegrid.llm.archives import file_system
from ridegrid.llm.slices import REMEMBERED
from ridegrid.llm.tables import read_table, stored
from ridegrid.llm.tokens import byte_letters
from ridegrid.session import fresh_dir

#: A file is closed once it holds this many tokens.
FILE_TOKENS = 4_000_000
SPACES = words.byte_table(b" \t\n\r\x0b\x0c")
#: Letters and digits are 1, marks 2.  The tokenizer parts them from each other, but for apostrophes and special tokens.
KINDS = np.array([chr(b).isalnum() + 2 * (chr(b) in '!"#$%&()*+,-./:;=?@[]^_`{}~') if b < 128 else 0 for b in range(256)],
                 np.uint8)
#: Words that the tokenizer receives together.
WORDS_TOGETHER = 20_000
MARK = b"WAVELET1"
#: Documents whose digests are returned together.
ROWS = 10_000


class WaveletMatrix:
    """A sequence of ids as planes of bits, with counts of the ones before every 64th place."""

    def __init__(self, planes: list[np.ndarray], size: int):
        self.planes, self.size = planes, size
        self.before = [np.r_[0, np.cumsum(np.bitwise_count(p), dtype=np.int64)] for p in planes]
        self.zeros = [size - int(b[-1]) for b in self.before]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """The matrix of unsigned ids."""
        planes = []
        for digit in reversed(range(int(ids.max()).bit_length() if len(ids) else 0)):
            ones = (ids & ids.dtype.type(1 << digit)) != 0
            packed = np.zeros(len(ids) // 64 * 8 + 8, np.uint8)
            bits = np.packbits(ones, bitorder="little")
            packed[:len(bits)] = bits
            planes.append(packed.view("<u8"))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(planes, len(ids))

    def ids(self) -> np.ndarray:
        """All ids in order, built up from the last plane."""
        ids = np.zeros(self.size, np.uint32)
        for digit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane.view(np.uint8), count=self.size, bitorder="little").view(bool)
            behind, ids = ids, np.empty_like(ids)
            ids[~ones] = behind[:zeros]
            ids[ones] = behind[zeros:] | np.uint32(1 << digit)
        return ids

    def rank(self, plane: int, places: np.ndarray) -> np.ndarray:
        """Ones before each place of a plane."""
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        below = self.planes[plane][word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[plane][word] + np.bitwise_count(below)

    def select(self, plane: int, numbers: np.ndarray, bit: int) -> np.ndarray:
        """Place of the n-th one (or zero), counted from 0."""
        before = self.before[plane] if bit else np.arange(len(self.before[plane])) * 64 - self.before[plane]
        word = np.searchsorted(before, numbers, "right") - 1
        values = self.planes[plane][word] if bit else ~self.planes[plane][word]
        bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        return word * 64 + np.argmax(np.cumsum(bits, axis=1) > (numbers - before[word])[:, None], axis=1)

    def access(self, places: np.ndarray) -> np.ndarray:
        """Ids at these places."""
        ids = np.zeros(len(places), np.int64)
        for plane, zeros in enumerate(self.zeros):
            ones = self.rank(plane, places)
            bits = (self.planes[plane][places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1) == 1
            ids = ids * 2 + bits
            places = np.where(bits, zeros + ones, places - ones)
        return ids

    def _range(self, token: int) -> tuple[int, int]:
        """Where the occurrences of a token lie behind the last plane."""
        if token < 0 or token >> len(self.planes):
            return 0, 0
        ends = np.array([0, self.size])
        for plane, zeros in enumerate(self.zeros):
            ones = self.rank(plane, ends)
            ends = zeros + ones if token >> (len(self.planes) - 1 - plane) & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, token: int) -> int:
        first, last = self._range(token)
        return last - first

    def find(self, token: int) -> np.ndarray:
        """Places of all occurrences of a token, ascending."""
        places = np.arange(*self._range(token))
        for plane in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - plane) & 1
            places = self.select(plane, places - self.zeros[plane] * bit, bit)
        return places


def write_file(doc_ids: list[int | None], ends: np.ndarray, ids: np.ndarray) -> bytes:
    """One file: a header with the lengths of the parts, then document ids, their ends, and the planes, compressed."""
    matrix = WaveletMatrix.of(ids)
    unnamed = [i for i, d in enumerate(doc_ids) if d is None]
    parts = [np.array([d or 0 for d in doc_ids], "<i8"), ends.astype("<i8"), *matrix.planes]
    packer = zstandard.ZstdCompressor()
    parts = [packer.compress(p.tobytes()) for p in parts]
    head = json.dumps({"tokens": len(ids), "unnamed": unnamed, "parts": [len(p) for p in parts]}).encode()
    return MARK + len(head).to_bytes(8, "little") + head + b"".join(parts)


def read_file(data: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """Document ids, the place behind each document's last token, and the tokens."""
    if data[:8] != MARK:
        raise ValueError("not a token file")
    start = 16 + int.from_bytes(data[8:16], "little")
    head = json.loads(data[16:start])
    bounds = start + np.r_[0, np.cumsum(head["parts"])]
    if len(data) != bounds[-1]:
        raise ValueError("the token file is cut short")
    unpacker = zstandard.ZstdDecompressor()
    parts = [unpacker.decompress(data[a:b]) for a, b in zip(bounds, bounds[1:])]
    doc_ids = np.frombuffer(parts[0], "<i8").tolist()
    for i in head["unnamed"]:
        doc_ids[i] = None
    planes = [np.frombuffer(p, "<u8") for p in parts[2:]]
    return doc_ids, np.frombuffer(parts[1], "<i8"), WaveletMatrix(planes, head["tokens"])


class WordTokens:
    """Ids of texts, for tokenizers of bytes that lower-case words and keep letters together, but never join what
    white space or ``KINDS`` part.  Each distinct word is encoded once."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kind = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self.kind)
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.known = {}

    def encode_words(self, found: list[bytes]) -> list[bytes]:
        """Ids of each word; normalising only lower-cases words of Latin letters, so the model gets these directly."""
        out, others, tokenize, kind = [], [], self.tokenizer.model.tokenize, self.kind
        for word in found:
            if not word.isalpha():  # true for ASCII letters only
                text = word.decode()
                if not text.isalpha() or max(text) >= "\u0100":
                    others.append(len(out))
                    out.append(text)
                    continue
                word = text.lower().encode()
            letters = word.lower().decode("latin-1").translate(self.letters)
            out.append(array(kind, [t.id for t in tokenize(letters)]).tobytes())
        for start in range(0, len(others), WORDS_TOGETHER):
            some = others[start:start + WORDS_TOGETHER]
            encoded = self.tokenizer.encode_batch_fast([out[i] for i in some], add_special_tokens=False)
            for i, encoding in zip(some, encoded, strict=True):
                out[i] = array(kind, encoding.ids).tobytes()
        return out

    def encode(self, texts: pa.Array, end: int) -> list[np.ndarray]:
        """Ids of each text with ``end`` behind them; null counts as empty."""
        data = words.joined(texts)
        sizes = np.frombuffer(pc.binary_length(texts.fill_null("")).cast(pa.int64()).buffers()[1], np.int64)
        text_ends = np.cumsum(sizes[:len(texts)] + 1)
        out, held, start, done = [], [], 0, 0
        for block in words.blocks(data, SPACES):
            found, text = words.find_words(block, SPACES, kinds=KINDS), block.tobytes()
            keys, first, place = np.unique(found.hashes, return_index=True, return_inverse=True)
            keys = keys.tolist()
            pieces = list(map(self.known.get, keys))
            new = [i for i, ids in enumerate(pieces) if ids is None]
            extents = zip(found.starts[first[new]].tolist(), found.ends[first[new]].tolist())
            for i, ids in zip(new, self.encode_words([text[a:b] for a, b in extents]), strict=True):
                pieces[i] = self.known[keys[i]] = ids
            if len(self.known) > REMEMBERED:
                self.known.clear()
            lengths = np.array([len(p) for p in pieces], np.int64) // self.dtype.itemsize
            flat = np.frombuffer(b"".join(pieces), self.dtype)
            offsets = (np.cumsum(lengths) - lengths)[place]
            lengths = lengths[place]
            behind = np.cumsum(lengths)
            ids = flat[np.repeat(offsets - behind + lengths, lengths) + np.arange(behind[-1] if len(behind) else 0)]
            # Texts that end in this block: their last ids lie before the first word behind the text's end.
            last = np.searchsorted(text_ends, start + len(block), "right")
            cuts = np.r_[0, behind][np.searchsorted(found.starts, text_ends[done:last] - start)]
            parts = np.split(ids, cuts)
            for part in parts[:-1]:
                out.append(np.concatenate([*held, part, np.array([end], self.dtype)]))
                held = []
            held.append(parts[-1])
            start, done = start + len(block), last
        return out


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """The worker's encoder, with the words that it knows from earlier tasks."""
    return WordTokens(definition)


def encode_texts(documents: DataFrame, path: str, end: int) -> DataFrame:
    """``doc_id, n_tokens, ids``: little-endian ids of each text, with ``end`` behind them.

    Ids have 16 bits if the vocabulary allows it, else 32.
    """
    with open(path, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(shared.value)
        for batch in batches:
            ids = encoder.encode(batch["text"], end)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                "ids": pa.array([i.tobytes() for i in ids], pa.binary())})

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def write_token_files(encoded: DataFrame) -> DataFrame:
    """Write ``doc_id, n_tokens, ids`` in ascending order of ``doc_id`` (null first); lists the files.

    Columns are ``path, first_token, tokens, documents``: ``first_token`` counts the tokens of all files before.
    Documents that share an id follow each other in an order that depends on their tokens alone.
    """
    spark = encoded.sparkSession
    total = encoded.agg(F.sum("n_tokens")).first()[0] or 0
    order = ["doc_id", F.xxhash64("ids")]
    ordered = encoded.repartitionByRange(1 + int(total / (0.8 * FILE_TOKENS)), *order).sortWithinPartitions(*order)
    folder = fresh_dir(spark, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(folder)
        system.create_dir(base, recursive=True)
        doc_ids, parts, size, number = [], [], 0, 0

        def closed() -> pa.RecordBatch:
            path = f"{uuid.uuid4().hex}.tokens"
            with system.open_output_stream(f"{base}/{path}", compression=None) as out:
                out.write(write_file(doc_ids, np.cumsum([len(p) for p in parts]), np.concatenate(parts)))
            return pa.RecordBatch.from_pylist([{
                "path": f"{folder}/{path}", "part": TaskContext.get().partitionId(), "number": number,
                "tokens": size, "documents": len(doc_ids)}])

        for batch in batches:
            rows = zip(batch["doc_id"].to_pylist(), batch["n_tokens"].to_pylist(), batch["ids"].to_pylist(), strict=True)
            for doc_id, n_tokens, ids in rows:
                doc_ids.append(doc_id)
                parts.append(np.frombuffer(ids, "<u2" if len(ids) == 2 * n_tokens else "<u4"))
                size += len(parts[-1])
                if size >= FILE_TOKENS:
                    yield closed()
                    doc_ids, parts, size, number = [], [], 0, number + 1
        if doc_ids:
            yield closed()

    files = stored(ordered.mapInArrow(
        write, "path string, part long, number long, tokens long, documents long"), "token-file-list")
    # One row per file of millions of tokens.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first_token"), "tokens",
                        "documents")


def map_files(files: DataFrame, schema: str, answer) -> DataFrame:
    """Rows that ``answer(document ids, ends, matrix, first token)`` yields for each file, as dictionaries of columns."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                system, name = file_system(file["path"])
                with system.open_input_stream(name, compression=None) as source:
                    content = read_file(source.read())
                for columns in answer(*content, file["first_token"]):
                    yield pa.RecordBatch.from_pydict(columns)

    spread = files.select("path", "first_token").repartition(max(1, files.sparkSession.sparkContext.defaultParallelism))
    return spread.mapInArrow(read, schema)


def token_digests(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from its tokens in the files."""
    def digests(doc_ids, ends, matrix, first):
        starts, ids = np.r_[0, ends[:-1]], matrix.ids()
        for row in range(0, len(doc_ids), ROWS):
            a, b = starts[row:row + ROWS], ends[row:row + ROWS]
            yield {"doc_id": pa.array(doc_ids[row:row + ROWS], pa.int64()), "start": pa.array(a + first),
                   "n_tokens": pa.array(b - a),
                   "ids_crc32": pa.array([zlib.crc32(ids[i:j]) for i, j in zip(a, b)], pa.int64())}

    return map_files(files, "doc_id long, start long, n_tokens long, ids_crc32 long", digests)


def find_token(files: DataFrame, token: int) -> DataFrame:
    """``doc_id, place`` of every occurrence of a token; ``place`` counts from the document's first token."""
    def occurrences(doc_ids, ends, matrix, _):
        places = matrix.find(token)
        owners = np.searchsorted(ends, places, "right")
        yield {"doc_id": pa.array([doc_ids[i] for i in owners], pa.int64()),
               "place": pa.array(places - np.r_[0, ends][owners])}

    return map_files(files, "doc_id long, place long", occurrences)


def pack_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the tokens of all documents to files and report each document's tokens as read from them."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = stored(encode_texts(read_table(spark, data_dir, "documents"), path, end=1), "encoded")
    return token_digests(write_token_files(encoded))
