"""Token-id files: documents as one sequence of ids, stored as compressed byte or bit planes with an index.

A file holds, in this order:

- the eight bytes ``IDPLANE1``;
- chunks of up to ``block_ids`` ids. A chunk's ids are 32-bit little-endian numbers, transposed so that the first bytes
  of all ids come together, then the second bytes, and so on (or bit by bit). Each plane is compressed on its own. The
  high planes of a small vocabulary are all zeros and take a few bytes;
- the index, compressed: for each chunk its number of ids and the compressed length of each plane, then for each document
  its id and its number of tokens;
- the length of the index as a 64-bit number, and ``IDPLANE1`` again.

A chunk's place follows from the lengths before it, so a reader reaches any range of ids without reading the rest.
"""

from __future__ import annotations

import io
import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.kept import kept
from dugout.llm.storage import new_file, open_output, open_random
from dugout.sources.sinks import cut_lineage

MAGIC = b"IDPLANE1"
FILES = "part int, file string, documents long, ids long, bytes long"
DOCUMENTS = "part int, doc_id long, file_start long, n_tokens long, ids_crc32 long"
NO_ID = -(2**63)
BATCH_ROWS = 20_000
KNOWN_WORDS, KNOWN_PIECES = 300_000, 600_000
LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def split_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Transpose 32-bit ids into 4 byte planes (``plane_bits`` 8) or 32 bit planes (1)."""
    by_byte = np.ascontiguousarray(ids.astype("<u4")).view(np.uint8).reshape(-1, 4)
    if plane_bits == 8:
        return [plane.tobytes() for plane in by_byte.T]
    bits = np.unpackbits(by_byte, axis=1, bitorder="little")
    return [plane.tobytes() for plane in np.packbits(bits.T, axis=1, bitorder="little")]


def join_planes(planes: list[bytes], count: int) -> np.ndarray:
    """The ids that :func:`split_planes` took apart; the number of planes tells their kind."""
    if len(planes) == 4:
        by_byte = np.stack([np.frombuffer(plane, np.uint8) for plane in planes], axis=1)
    else:
        packed = np.stack([np.frombuffer(plane, np.uint8) for plane in planes])
        bits = np.unpackbits(packed, axis=1, count=count, bitorder="little")
        by_byte = np.packbits(bits.T, axis=1, bitorder="little")
    return np.ascontiguousarray(by_byte).view("<u4").reshape(-1)


class TokenFileWriter:
    """Writes documents' ids to a stream, holding no more than one chunk and the index."""

    def __init__(self, stream: BinaryIO, block_ids: int = 1 << 16, plane_bits: int = 8, level: int = 3):
        self.stream, self.block_ids, self.plane_bits = stream, block_ids, plane_bits
        self.packer = zstandard.ZstdCompressor(level=level)
        self.chunks: list[list[int]] = []
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []
        self.held, self.held_ids = [], 0
        self.bytes = stream.write(MAGIC) or len(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.lengths.append(len(ids))
        self.held.append(ids)
        self.held_ids += len(ids)
        if self.held_ids >= self.block_ids:
            ready = np.concatenate(self.held)
            whole = len(ready) - len(ready) % self.block_ids
            for start in range(0, whole, self.block_ids):
                self._write_chunk(ready[start : start + self.block_ids])
            self.held, self.held_ids = [ready[whole:]], len(ready) - whole

    def _write_chunk(self, ids: np.ndarray) -> None:
        planes = [self.packer.compress(plane) for plane in split_planes(ids, self.plane_bits)]
        self.stream.write(b"".join(planes))
        self.chunks.append([len(ids), *map(len, planes)])
        self.bytes += sum(map(len, planes))

    def close(self) -> int:
        """Write the last chunk and the index; return the size of the file."""
        if self.held_ids:
            self._write_chunk(np.concatenate(self.held))
        shape = np.array([len(self.chunks), 1 + 32 // self.plane_bits, len(self.doc_ids)], "<i8")
        index = [shape, np.array(self.chunks, "<i8"), np.array(self.doc_ids, "<i8"), np.array(self.lengths, "<i8")]
        packed = self.packer.compress(b"".join(part.tobytes() for part in index))
        self.stream.write(packed + len(packed).to_bytes(8, "little") + MAGIC)
        return self.bytes + len(packed) + 16


class TokenFileReader:
    """Reads the index of a token file, and any range of its ids."""

    def __init__(self, stream: BinaryIO, name: str = "token file"):
        self.stream = stream
        size = stream.seek(0, io.SEEK_END)
        stream.seek(max(0, size - 16))
        tail = stream.read(16)
        if size < 24 or tail[8:] != MAGIC:
            raise ValueError(f"{name} is not a complete token file")
        length = int.from_bytes(tail[:8], "little")
        stream.seek(size - 16 - length)
        index = np.frombuffer(zstandard.ZstdDecompressor().decompress(stream.read(length)), "<i8")
        chunks, width, documents = index[:3]
        table = index[3 : 3 + chunks * width].reshape(chunks, width)
        self.doc_ids = index[3 + chunks * width :][:documents]
        self.lengths = index[3 + chunks * width + documents :]
        self.plane_lengths = table[:, 1:]
        self.chunk_starts = np.concatenate([[0], np.cumsum(table[:, 0])])
        self.places = len(MAGIC) + np.concatenate([[0], np.cumsum(self.plane_lengths.sum(axis=1))])

    def chunk(self, number: int) -> np.ndarray:
        self.stream.seek(int(self.places[number]))
        packed, planes = self.stream.read(int(self.plane_lengths[number].sum())), []
        for length in self.plane_lengths[number]:
            planes.append(zstandard.ZstdDecompressor().decompress(packed[:length]))
            packed = packed[length:]
        return join_planes(planes, int(self.chunk_starts[number + 1] - self.chunk_starts[number]))

    def ids(self, start: int, count: int) -> np.ndarray:
        """The ids at positions ``start`` to ``start + count``, from the chunks that hold them."""
        first = int(np.searchsorted(self.chunk_starts, start, side="right")) - 1
        last = int(np.searchsorted(self.chunk_starts, start + count, side="left"))
        parts = [self.chunk(number) for number in range(first, last)] if count > 0 else []
        offset = start - int(self.chunk_starts[first])
        return np.concatenate([np.empty(0, "<u4"), *parts])[offset : offset + count].astype("<u4")

    def documents(self) -> Iterator[tuple[int | None, Iterator[np.ndarray]]]:
        """Each document's id and its token ids in pieces, from one pass over the chunks."""
        number, held = 0, np.empty(0, "<u4")

        def pieces(left: int) -> Iterator[np.ndarray]:
            nonlocal number, held
            while left:
                if not len(held):
                    held, number = self.chunk(number), number + 1
                piece, held = held[:left], held[left:]
                left -= len(piece)
                yield piece

        for doc_id, length in zip(self.doc_ids.tolist(), self.lengths.tolist()):
            yield None if doc_id == NO_ID else doc_id, pieces(length)


def step_types(rules: dict, part: str, steps: str) -> list[str]:
    """The types of the steps of a part of a tokenizer's rules, in order."""
    whole = rules.get(part) or {}
    return [step.get("type") for step in whole.get(steps, [whole])]


def byte_names() -> dict[int, int]:
    """The characters that stand for bytes in byte-level vocabularies, where they are not the bytes' own Latin-1 characters.

    White space, control characters and the soft hyphen take the code points from 256 on, in order.
    """
    hidden = [*range(33), *range(127, 161), 173]
    return {byte: 256 + place for place, byte in enumerate(hidden)}


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, remembering the ids of words.

    Such a tokenizer gives a text the ids of its words one after the other, so each word needs encoding once. A word of
    letters with punctuation behind it splits there too. Where the tokenizer lower-cases and spells words by their bytes,
    Latin words go straight to its merge rules, which is several times faster than its full path.
    """

    def __init__(self, tokenizer_json: str, known_words: int = KNOWN_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_str(tokenizer_json), known_words
        self.model = self.tokenizer.model
        rules = json.loads(tokenizer_json)
        self.lower_cases = "Lowercase" in step_types(rules, "normalizer", "normalizers")
        self.merges_latin = (
            set(step_types(rules, "normalizer", "normalizers")) <= {"NFC", "Replace", "Lowercase"}
            and self.lower_cases
            and step_types(rules, "pre_tokenizer", "pretokenizers") == ["Split", "ByteLevel"]
        )
        self.byte_names = byte_names()
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) >= KNOWN_PIECES:  # pieces that are asked for again move on to the new generation
                self.older, self.pieces = self.pieces, {}
            ids = self.older.get(piece)
            if ids is None:
                if self.merges_latin and LATIN_WORD.fullmatch(piece):
                    spelled = piece.lower()
                    if not spelled.isascii():
                        spelled = spelled.encode().decode("latin-1").translate(self.byte_names)
                    found = [token.id for token in self.model.tokenize(spelled)]
                else:
                    found = self.tokenizer.encode(piece, add_special_tokens=False).ids
                ids = struct.pack(f"<{len(found)}I", *found)
            self.pieces[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        letters = word.rstrip(".,;:!?")
        if not letters.isalpha():
            return self._piece(word)
        tail = word[len(letters) :]
        return self._piece(letters.lower() if self.lower_cases and letters.isascii() else letters) + (self._piece(tail) if tail else b"")

    def __call__(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        if len(self.words) >= self.limit:
            self.words.clear()
        words, known = text.replace("\n", " ").split(" "), self.words
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return b"".join(map(known.__getitem__, words))


class TextEncoder:
    """Encodes whole texts with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def __call__(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def encoder(tokenizer_json: str) -> WordEncoder | TextEncoder:
    """The encoder of this process, kept from task to task with the words it knows."""
    kind = WordEncoder if drops_white_space(tokenizer_json) else TextEncoder
    return kept(("encoder", tokenizer_json), lambda: kind(tokenizer_json))


def drops_white_space(tokenizer_json: str) -> bool:
    """Whether the tokenizer's own rules split at white space and leave it out, so that words can be encoded apart."""
    rules = json.loads(tokenizer_json)
    splitter = rules.get("pre_tokenizer") or {}
    steps = splitter.get("pretokenizers", [splitter])
    for step in steps:
        pattern = step.get("pattern")
        rule = pattern.get("Regex", "") if isinstance(pattern, dict) else ""
        if step.get("type") in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer"):
            return True
        if step.get("type") == "Split" and step.get("behavior") == "Removed" and step.get("invert"):
            # The rule names what is kept: no alternative may match white space.
            return r"[^\s\p{L}\p{N}]+" in rule and " ?" not in rule and r"|\s" not in rule
    return False


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
    block_ids: int = 1 << 16,
    plane_bits: int = 8,
) -> DataFrame:
    """Encode every document, end it with ``end_id`` and write all ids in ascending document order.

    Returns the manifest: one row per file with its part number, name, documents, ids and bytes. The files in the order of
    their part numbers hold the documents in the order of their ids. Rows with the same id come in the order of their
    texts' hashes, a NULL id comes first, and a NULL or empty text has only the end id. Other columns are ignored. An empty table gives
    an empty manifest. ``tokenizer_file`` is read here and sent to the tasks; it defaults to the word tokenizer in the
    folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as source:
        tokenizer_json = source.read()
    rows = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")
    )
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json)
        end, file, writer, ids = np.array([end_id], "<u4").tobytes(), new_file(folder, ".ids"), None, 0
        for batch in batches:
            for key, body in zip(*batch.columns):
                if writer is None:
                    stream = open_output(file)
                    writer = TokenFileWriter(stream, block_ids, plane_bits)
                tokens = np.frombuffer(encode(body.as_py()) + end, "<u4")
                writer.add(key.as_py(), tokens)
                ids += len(tokens)
        if writer:
            size = writer.close()
            stream.close()
            part = pa.array([TaskContext.get().partitionId()], pa.int32())
            row = [part, pa.array([file]), *(pa.array([n], pa.int64()) for n in (len(writer.doc_ids), ids, size))]
            yield pa.RecordBatch.from_arrays(row, ["part", "file", "documents", "ids", "bytes"])

    return cut_lineage(ordered.mapInArrow(write, FILES), "token-manifest")


def read_documents(manifest: DataFrame) -> DataFrame:
    """Read the files of a manifest back: each document's place in the whole sequence, length and checksum.

    ``start`` counts the ids of all documents before it, over all files. ``ids_crc32`` is the CRC-32 of its ids as
    little-endian 32-bit numbers. A document is read in pieces, so its length does not matter.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = manifest.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, file in zip(*(column.to_pylist() for column in batch.columns)):
                with open_random(file) as stream:
                    start, rows = 0, []
                    for doc_id, pieces in TokenFileReader(stream, file).documents():
                        length = checksum = 0
                        for piece in pieces:
                            checksum = zlib.crc32(np.ascontiguousarray(piece), checksum)
                            length += len(piece)
                        rows.append((part, doc_id, start, length, checksum))
                        start += length
                        if len(rows) == BATCH_ROWS:
                            yield _batch(rows)
                            rows = []
                    if rows:
                        yield _batch(rows)

    found = manifest.select("part", "file").repartition(max(1, manifest.count())).mapInArrow(read, DOCUMENTS)
    return found.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["part", "doc_id", "file_start", "n_tokens", "ids_crc32"]
    kinds = [pa.int32(), *[pa.int64()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
