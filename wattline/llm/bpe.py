"""BPE encoding and decoding with reuse of content-defined chunks.

A rolling hash over the characters cuts every text at places that depend on the nearby text only,
so passages that documents share fall into the same chunks wherever they stand. A task encodes each
distinct chunk once and keeps its tokens. A cut may fall inside a word, where the tokens of the two
chunks are not those of the whole: the word across each join is encoded anew, widened to the
next blank on either side. Pieces that end at blanks have exactly the tokens they have within the
whole text, for tokenizers that always separate words at blanks and drop these.

Nothing is shuffled: a lost task is repeated from its own input.
"""

from __future__ import annotations

import json
import os
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.sources.tables import read_table

WINDOW = 16  # characters that decide whether a chunk ends
CHUNK = 1024  # characters of a chunk on average
KEPT_WORDS = 600_000  # bounds on what a task remembers
KEPT_CHUNK_BYTES = 32_000_000


class _Words(dict):
    """Tokens of single words as bytes (little-endian unsigned 32-bit ids)."""

    def __init__(self, tokenizer):
        super().__init__({"": b""})
        self.tokenizer = tokenizer

    def __missing__(self, word):
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def joined(self, words: list[str]) -> bytes:
        """Tokens of ``words`` in turn. New ones are encoded in one call, and its tokens dealt out by
        where they start; words that normalising may shift are encoded alone."""
        if len(self) > KEPT_WORDS:
            self.clear()
            self[""] = b""
        new = [w for w in set(words) if w not in self and is_normalized("NFC", w)]
        if new:
            found = self.tokenizer.encode(" ".join(new), add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            ends = np.cumsum([len(w) + 1 for w in new])
            cuts = 4 * np.searchsorted([start for start, _ in found.offsets], ends)
            at = 0
            for word, cut in zip(new, cuts.tolist()):
                self[word] = ids[at:cut]
                at = cut
        return b"".join(map(self.__getitem__, words))


class ChunkEncoder:
    """Encodes whole texts, remembering words and chunks within fixed bounds."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(spec)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.words, self.chunks, self.kept = _Words(tokenizer), {}, 0

    def encode(self, text: str | None) -> bytes:
        text = (text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ")
        out, carried, at = [], "", 0
        for end in cut_points(text):
            head, body, tail = self._chunk(text[at:end])
            if body is None:  # no blank inside: the word goes on through this chunk
                carried += head
            else:
                out += self.words[carried + head], body
                carried = tail
            at = end
        out.append(self.words[carried])
        return b"".join(out)

    def _chunk(self, chunk: str) -> tuple[str, bytes | None, str]:
        """The partial words at both ends and the tokens of all between them."""
        found = self.chunks.get(chunk)
        if found is None:
            head, blank, rest = chunk.partition(" ")
            if not blank:
                return head, None, ""
            inner, _, tail = rest.rpartition(" ")
            found = head, self.words.joined(inner.split(" ")), tail
            self.kept += 2 * len(chunk) + len(found[1])
            if self.kept > KEPT_CHUNK_BYTES:
                self.chunks.clear()
                self.kept = 0
            self.chunks[chunk] = found
        return found


def cut_points(text: str) -> list[int]:
    """Ends of the chunks of ``text``: after each window of characters whose polynomial hash falls
    into one of CHUNK classes, and at the end of the text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(codes) <= WINDOW:
        return [len(codes)] if len(codes) else []
    hashed, factor, width = codes * np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), 1
    while width < WINDOW:  # hashes of windows twice as wide, from two that adjoin
        hashed = hashed[:-width] * factor + hashed[width:]
        factor, width = np.multiply(factor, factor, dtype=np.uint32), 2 * width
    ends = np.flatnonzero(hashed * np.uint32(0xC2B2AE35) < np.uint32(2**32 // CHUNK)) + WINDOW
    return ends.tolist() + ([len(codes)] if not len(ends) or ends[-1] != len(codes) else [])


@cache
def _encoder(spec: str) -> ChunkEncoder:
    return ChunkEncoder(spec)


@cache
def _pieces(spec: str):
    """The text of every token id if the tokenizer joins tokens with blanks, else the tokenizer."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    if json.loads(spec).get("decoder"):
        return tokenizer
    return [tokenizer.id_to_token(i) or "" for i in range(max(tokenizer.get_vocab().values()) + 1)]


def read_tokenizer(path: str) -> str:
    """The definition of a tokenizer; it is sent to the tasks, which need no file of their own."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_text(text, spec: str):
    """Column of token ids as binary (little-endian unsigned 32-bit), without special tokens added.
    A null or empty text has none."""
    from pyspark import SparkContext

    shared = SparkContext._active_spark_context.broadcast(spec)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(_encoder(shared.value).encode)

    return encode(text)


def decode_ids(ids, spec: str):
    """Column of the text that the token ids stand for, special tokens included."""
    from pyspark import SparkContext

    shared = SparkContext._active_spark_context.broadcast(spec)

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        pieces = _pieces(shared.value)
        lists = (np.frombuffer(x or b"", "<u4").tolist() for x in rows)  # one at a time: lists take much memory
        if isinstance(pieces, list):
            return pd.Series([" ".join(map(pieces.__getitem__, x)) for x in lists], dtype=object)
        return pd.Series([pieces.decode(x, skip_special_tokens=False) for x in lists], dtype=object)

    return decode(ids)


def encode_documents(documents: DataFrame, spec: str, text: str = "text") -> DataFrame:
    """``documents`` with ``token_ids`` (binary) and ``n_tokens``; columns of these names are
    replaced, and every row gives one row."""
    return (documents.drop("token_ids", "n_tokens").withColumn("token_ids", encode_text(F.col(text), spec))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


def tokenized_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document. ``tokenizer``
    is the path of a tokenizer file; the folder in TOKENIZER_DIR holds the usual one."""
    spec = read_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = encode_documents(read_table(spark, root, "documents").select("doc_id", "text"), spec)
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(decode_ids(F.col("token_ids"), spec).cast("binary"), 256).alias("decoded_sha256"))
