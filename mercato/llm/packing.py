"""Pack tokenised documents into training sequences of a fixed length.

Documents are tokenised whole and cut into pieces of at most one sequence. The
pieces are dealt to random groups, and each group is packed by itself: longest
piece first, into the first sequence with room, which a tournament tree over
the sequences' free space finds in logarithmic time.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cached_property
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from mercato.llm.staging import table

LENGTH = 2048
END_ID = 1
GROUP_DOCS = 4096
CACHED_WORDS = 400_000
VOCABULARY = "word_bpe_49k.json"


class WordTokenizer:
    """Token ids of whole texts for a lower-casing tokenizer that never joins across white space.

    Each distinct run of non-space bytes is tokenised once and its ids are
    reused. Only the first ``CACHED_WORDS`` runs are kept, which holds all
    frequent words; later ones are tokenised wherever they occur.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer, self._ids = Tokenizer.from_str(definition), {}
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._ids |= self._tokenise({b",", b"."})

    def _tokenise(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of each word. Words of letters go in one text, cut where a token ends a word."""
        plain, found = [], {}
        for w in words:
            text = w.decode()
            # A few letters are composed of several characters once normalised, and would end the word early.
            if text.isalpha() and (text.isascii() or normalize("NFC", text).lower().isalpha()):
                plain.append(w)
            else:
                found[w] = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if plain:
            ids = np.array(self._tokenizer.encode(b" ".join(plain).decode(), add_special_tokens=False).ids, "<u4")
            cuts, raw, start = (4 * (np.flatnonzero(self._ends[ids]) + 1)).tolist(), ids.tobytes(), 0
            for w, cut in zip(plain, cuts, strict=True):
                found[w], start = raw[start:cut], cut
        return found

    def encode(self, text: bytes) -> bytes:
        """The ids as consecutive little-endian unsigned 32-bit integers."""
        words, ids = (text if b"<|" in text else text.lower()).split(), self._ids  # special tokens are case-sensitive
        parts = list(map(ids.get, words))
        if None in parts:
            # A comma or full stop after a letter is a token run of its own.
            fresh = {w: w[:-1] if w[-1:] in (b",", b".") and w[-2:-1].isalpha() else w for w, p in zip(words, parts) if p is None}
            known = self._tokenise({stem for stem in fresh.values() if stem not in ids})
            for w, stem in fresh.items():
                if stem != w:
                    known[w] = (known[stem] if stem in known else ids[stem]) + ids[w[-1:]]
            parts = [known[w] if p is None else p for w, p in zip(words, parts)]
            if len(ids) < CACHED_WORDS:
                ids.update(known)
        return b"".join(parts)


class Vocabulary:
    """A tokenizer definition to broadcast. Each worker process builds one tokenizer from it.

    Later tasks there know the words of earlier ones. The tokenizer and its words go with the
    broadcast, which a worker drops at its first task without it, so later stages have their memory.
    """

    def __init__(self, definition: str):
        self.definition = definition

    @cached_property
    def tokenizer(self) -> WordTokenizer:
        return WordTokenizer(self.definition)


def token_pieces(docs: DataFrame, tokenizer: str, ident: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per piece of each document: ``start``, ``length``, ``ids_crc32``, ``doc_tokens``.

    ``tokenizer`` is the path of a tokenizer definition. Every document ends with
    the id ``END_ID``, so a null or empty text is one piece of one id.
    """
    with open(tokenizer, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(f.read()))  # of fixed size
    end = np.array([END_ID], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.value.tokenizer.encode
        for batch in batches:
            place, start, size, crc, total = [], [], [], [], []
            for i, raw in enumerate(batch.column(1)):
                ids = encode(raw.as_py() or b"") + end
                for at in range(0, len(ids), 4 * length):
                    part = ids[at:at + 4 * length]
                    place.append(i)
                    start.append(at // 4)
                    size.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    total.append(len(ids) // 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(place, pa.int32())), *(pa.array(x, pa.int64()) for x in (start, size, crc, total))],
                names=[ident, "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema[ident].dataType.simpleString()
    return docs.select(ident, F.col(text).cast("binary")).mapInArrow(
        pieces, f"`{ident}` {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def first_fit(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size, given longest first, in the first bin with enough room.

    ``tree[1]`` is the largest free space of all bins; each inner node holds the
    larger of its two halves, so one walk down finds the leftmost bin that fits.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    tree = [room] * (2 * leaves)
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, room - tree[node]
        tree[node] -= size
        while node > 1:
            node //= 2
            best = max(tree[2 * node], tree[2 * node + 1])
            if tree[node] == best:
                break
            tree[node] = best
    return bins, offsets


def pack(pieces: DataFrame, documents: int, ident: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece.

    ``documents`` is about how many documents there are; it sets the number of
    random groups, each of about ``GROUP_DOCS`` documents. Repeated rows are packed as
    often as they occur; no rows give no sequences.
    """
    groups = -(-documents // GROUP_DOCS) or 1

    def place(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["length", ident, "start"], ascending=[False, True, True], ignore_index=True)
        bins, offsets = first_fit(pdf["length"].to_numpy(), length)
        pdf["sequence_id"], pdf["offset"] = (int(pdf["_group"].iloc[0]) << 32) + bins, offsets
        return pdf.drop(columns="_group")

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return (pieces.withColumn("_group", F.pmod(F.xxhash64(ident, "start", "ids_crc32"), F.lit(groups)))
            .groupBy("_group").applyInPandas(place, f"{fields}, sequence_id long, offset long"))


def packed(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    return pack(token_pieces(docs, tokenizer), docs.count())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents, tokenised with the lower-case word vocabulary in ``TOKENIZER_DIR``."""
    return packed(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
