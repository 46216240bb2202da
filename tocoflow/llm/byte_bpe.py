"""Byte-level BPE encoding and decoding of whole texts."""

from __future__ import annotations

import base64
import functools
import hashlib
import json
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

#: How the vocabulary splits a text before merging; white space is the Unicode property.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

VOCABULARY = "byte_bpe_50k"

#: Pieces whose ids a worker remembers, and the longest piece that it remembers.
CACHED_PIECES, CACHED_LENGTH = 400_000, 40

#: Texts are encoded in runs of about so many characters.
RUN_CHARS = 1 << 20


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class ByteBpe:
    """Encodes and decodes with the ranks and merges in one folder of vocabularies."""

    def __init__(self, folder: str, name: str = VOCABULARY):
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        with open(os.path.join(folder, f"{name}.json"), encoding="utf-8") as f:
            merges = json.load(f)["model"]["merges"]
        characters = byte_characters()
        vocabulary = {"".join(map(characters.__getitem__, token)): rank for token, rank in ranks.items()}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self._merger = Tokenizer(models.BPE(vocab=vocabulary, merges=pairs))
        self._merger.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._known: dict[str, tuple[int, ...]] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of every text. Each distinct piece of the texts is merged once."""
        pieces = [SPLIT.findall(text) for text in texts]
        known = self._known
        new = list({p for own in pieces for p in own if p not in known})
        found = dict(zip(new, (tuple(e.ids) for e in self._merger.encode_batch_fast(new, add_special_tokens=False))))
        if len(known) + len(found) > CACHED_PIECES:
            found |= {p: known[p] for own in pieces for p in own if p in known}
            known.clear()
        known.update(found)
        out = [[i for p in own for i in known[p]] for own in pieces]
        for p in new:
            if len(p) > CACHED_LENGTH:
                del known[p]
        return out

    def decode_bytes(self, ids: list[int]) -> bytes:
        """The bytes of the tokens in order; a character split over several tokens comes back whole."""
        return b"".join(map(self._bytes.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        return self.decode_bytes(ids).decode("utf-8", errors="replace")


@functools.cache
def _codec(folder: str) -> ByteBpe:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteBpe(folder)


def _runs(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts of a column in runs of bounded length, each with its first row; nulls are empty."""
    first, run, size = 0, [], 0
    for text in column:
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= RUN_CHARS:
            yield first, run
            first, run, size = first + len(run), [], 0
    if run:
        yield first, run


def encode_documents(docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_tokens, token_ids) of every row of ``docs``; a null text has no tokens.

    ``folder`` holds the vocabulary and must be readable on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(folder)
        for batch in batches:
            for first, texts in _runs(batch.column("text")):
                ids = codec.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(map(len, ids), pa.int64()),
                     pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "n_tokens", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, token_ids array<int>")


def token_digests(docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): a round trip of every text, as digests.

    ids_sha256 is over the decimal ids joined by single spaces, decoded_sha256 over
    the decoded bytes, which equal the text's. A null text is empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(folder)
        for batch in batches:
            for first, texts in _runs(batch.column("text")):
                ids = codec.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(map(len, ids), pa.int64()),
                     pa.array([hashlib.sha256(" ".join(map(str, x)).encode()).hexdigest() for x in ids], pa.string()),
                     pa.array([hashlib.sha256(codec.decode_bytes(x)).hexdigest() for x in ids], pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
