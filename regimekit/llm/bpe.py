"""Byte-pair encoding of whole texts that encodes repeated passages once.

A rolling hash over the bytes cuts every text where its content says so, so a
passage that documents share falls into the same chunks wherever it stands. A
task encodes each distinct chunk once while it remembers it. A cut may fall inside a word: the text
between the last white space before a join and the first after it is encoded
again as a whole, and from there on both sides agree with the encoding of the
uncut text, because no token spans white space.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from regimekit.llm.storage import give_back_memory

CHUNK_BITS = 10  # chunks are about 2**10 bytes long
KEPT_BYTES = 12 << 20  # of words, of runs and of chunks that a worker remembers, twice over
ENTRY = 200  # bytes that an entry takes besides its contents
PART = 2 << 20  # bytes of text whose results leave a worker together

_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)


def cuts(data: bytes) -> np.ndarray:
    """Chunk ends: where a hash of the last 32 bytes has its top bits all 0, and the end."""
    h = _GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8, 16):  # the hash of twice as many bytes each time
        h[width:] = h[width:] + (h[:-width] << np.uint32(width))
    found = np.flatnonzero(h >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    return found if len(found) and found[-1] == len(data) else np.append(found, len(data))


class _Kept(dict):
    """Values computed on first use. Of those before the last ``most`` bytes of new ones, only what is in use is kept."""

    def __init__(self, compute, most: int = KEPT_BYTES):
        self.compute, self.most, self.before, self.size = compute, most, {}, 0

    def __missing__(self, key: bytes):
        value = self.before.get(key)
        if value is None:
            value = self.compute(key)
        if self.size >= self.most:
            self.before = dict(self)
            self.clear()
            self.size = 0
        self[key] = value
        self.size += ENTRY + len(key) + (sum(map(len, value)) if isinstance(value, tuple) else len(value or b""))
        return value


class ChunkEncoder:
    """Encodes texts with a tokenizer whose tokens never span white space."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = None
        if self.tokenizer.decoder is None:  # then decoding joins the tokens with spaces
            size = self.tokenizer.get_vocab_size(with_added_tokens=True)
            self.pieces = [self.tokenizer.id_to_token(i) for i in range(size)]
        # Whether the tokenizer reads a word as its lower-case letters and a
        # following comma or full stop apart from it; most runs are of that kind.
        letters = string.ascii_lowercase
        self.simple = [
            [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self._normal(letters.upper() + mark))]
            for mark in ("", ",", ".")
        ] == [[letters], [letters, ","], [letters, "."]] if self.tokenizer.pre_tokenizer else False
        self.forget()

    def forget(self) -> None:
        """Start anew with nothing encoded."""
        self.words = _Kept(self._encode_word)
        self.runs = _Kept(self._encode_run)
        self.chunks = _Kept(self._encode_chunk)

    def _normal(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def _encode_word(self, word: bytes) -> bytes:
        """Ids of lower-case letters, or of a comma or full stop after a word."""
        return np.array([t.id for t in self.tokenizer.model.tokenize(word.decode())], "<u4").tobytes()

    def _encode_run(self, run: bytes) -> bytes:
        """Ids of a text without inner white space, as little-endian 32-bit integers."""
        if self.simple:
            word = run[:-1] if run[-1] in b",." else run
            if word.isalpha():  # bytes: A-Z and a-z only
                ids = self.words[word.lower()]
                return ids if word is run else ids + self.words[run[-1:]]
        found = self.tokenizer.encode(run.decode("utf-8"), add_special_tokens=False)
        return np.array(found.ids, "<u4").tobytes()

    def _encode_chunk(self, chunk: bytes) -> tuple[bytes, bytes, bytes] | None:
        """Text before the first white space, ids between, text after the last; None without any."""
        head, *inner = chunk.replace(b"\n", b" ").split(b" ")
        if not inner:
            return None
        tail = inner.pop()
        return head, b"".join(map(self.runs.__getitem__, filter(None, inner))), tail

    def encode(self, text: str) -> bytes:
        """Ids of the whole text, as little-endian 32-bit integers."""
        data, found, open_run, start = text.encode("utf-8"), [], [], 0
        for end in cuts(data).tolist():
            chunk = data[start:end]
            start = end
            parts = self.chunks[chunk]
            if parts is None:
                open_run.append(chunk)
                continue
            open_run.append(parts[0])
            if joined := b"".join(open_run):
                found.append(self.runs[joined])
            found.append(parts[1])
            open_run = [parts[2]]
        if joined := b"".join(open_run):
            found.append(self.runs[joined])
        return b"".join(found)

    def decode(self, ids: np.ndarray) -> str:
        """What the tokenizer decodes the ids to, special tokens included."""
        if self.pieces is None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return " ".join(map(self.pieces.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> ChunkEncoder:
    """One encoder a worker, since a tokenizer takes long to build; each task starts with nothing encoded."""
    return ChunkEncoder(definition)


def encode_documents(documents: DataFrame, tokenizer_file: str, digests_only: bool = False) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` for every row, or digests of the last two.

    ``tokenizer_file`` is read where this is called. ``ids`` are what the
    tokenizer gives for the whole text without added special tokens, and
    ``decoded`` is what it decodes them to. With ``digests_only`` the columns
    are ``ids_sha256`` (of little-endian 32-bit integers) and ``decoded_sha256``
    (of UTF-8). A null text counts as empty; repeated rows and null ids give a row
    each, and other columns play no part. What a worker remembers of earlier texts
    is limited in bytes, also for texts without any white space.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    names = ["ids_sha256", "decoded_sha256"] if digests_only else ["ids", "decoded"]

    kinds = (pa.string() if digests_only else pa.list_(pa.int32()), pa.string())

    def results(ids: list, rows: list[tuple]) -> pa.RecordBatch:
        counts, first, second = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(first, kinds[0]), pa.array(second, kinds[1])],
            names=["doc_id", "n_tokens", *names],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            doc_ids, rows, size = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                data = encoder.encode(text.as_py() or "")
                ids = np.frombuffer(data, "<u4")
                decoded = encoder.decode(ids)
                doc_ids.append(doc_id)
                rows.append((
                    len(ids),
                    hashlib.sha256(data).hexdigest() if digests_only else ids.astype(np.int32),
                    hashlib.sha256(decoded.encode()).hexdigest() if digests_only else decoded,
                ))
                size += len(decoded)
                if size > PART:
                    yield results(doc_ids, rows)
                    doc_ids, rows, size = [], [], 0
            if rows:
                yield results(doc_ids, rows)
        encoder.forget()
        give_back_memory()

    types = ("string", "string") if digests_only else ("array<int>", "string")
    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, f"doc_id long, n_tokens long, {names[0]} {types[0]}, {names[1]} {types[1]}"
    )
