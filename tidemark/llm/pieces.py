"""SentencePiece encoding and decoding of documents of any length.

Every word is encoded as the model's own BPE rule asks: its characters are merged
pair by pair, the pair whose piece has the highest score first and the leftmost
of equals.  Scores are merge ranks, so their order counts and their sum means
nothing.  No piece reaches across the start of a word, so a giant document is
cut there into chunks, which are encoded wherever there is room.

Characters outside the vocabulary become byte pieces.  Null and empty texts
have no pieces (null decodes to the empty text).  A text that holds the model's
own blank mark decodes it as a blank; everything else decodes to itself.  A
giant text without blanks is one word and stays whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.documents import first_words, in_portions, load_documents

BLANK = "▁"
#: Characters per chunk of a giant document.
CHUNK = 50_000
#: Words whose pieces a worker remembers.
MEMORY = 500_000
#: A place where no piece of the usual vocabularies reaches across: before a blank that follows other text.
WORD_START = re.compile(f"(?<=[^{BLANK}])(?={BLANK})")

_models: dict = {}


class PieceModel:
    """A model's pieces, and the merging of words into them."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.vocab_size())
        special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        self.ids = {model.id_to_piece(i): i for i in every if i not in special}
        # Merges are taken from a heap, lowest number first.
        self.order = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}
        self.one_word = not any(WORD_START.search(piece) for piece in self.ids)
        self.raw = [b""] * model.vocab_size()
        for piece, i in self.ids.items():
            self.raw[i] = piece.replace(BLANK, " ").encode()
        for byte, i in self.byte_ids.items():
            self.raw[i] = bytes([byte])
        self.known: dict[str, bytes] = {}

    def merge(self, word: str) -> list[str]:
        """The word's characters, merged into pieces in the model's order."""
        size, order = len(word), self.order
        # Where the piece that starts at a place stops (0: none starts there), and where the one before it starts.
        stops, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(order[pair], i, i + 2) for i in range(size - 1) if (pair := word[i : i + 2]) in order]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = stops[start]
            if not middle or middle >= stop or stops[middle] != stop:
                continue
            stops[start], stops[middle] = stop, 0
            if stop < size:
                before[stop] = start
                if (rank := order.get(word[start : stops[stop]])) is not None:
                    heappush(heap, (rank, start, stops[stop]))
            if start and (rank := order.get(word[before[start] : stop])) is not None:
                heappush(heap, (rank, before[start], stop))
        return [word[start:stop] for start, stop in enumerate(stops) if stop]

    def word_ids(self, word: str) -> bytes:
        """Piece ids of a word, as little-endian unsigned 32-bit integers."""
        found: list[int] = []
        for piece in self.merge(word):
            own = self.ids.get(piece)
            found.extend([own] if own is not None else [self.byte_ids[b] for b in piece.encode("utf-8", "replace")])
        return np.array(found, "<u4").tobytes()

    def words(self, text: str) -> list[str]:
        return WORD_START.split(text) if self.one_word else [text]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a marked text (see ``marked``)."""
        if len(self.known) > MEMORY:
            self.known = first_words(self.known, MEMORY // 2)
        words = self.words(text) if text else []
        found = list(map(self.known.get, words))
        for i, ids in enumerate(found):
            if ids is None:
                found[i] = ids = self.known.get(words[i]) or self.word_ids(words[i])
                if len(words[i]) < 100:
                    self.known[words[i]] = ids
        return np.frombuffer(b"".join(found), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:]


def load_model(path: str) -> PieceModel:
    return _models.get(path) or _models.setdefault(path, PieceModel(path))


def marked(text: str) -> str:
    """Text as the model sees it: a blank in front, blanks as marks."""
    return BLANK + text.replace(" ", BLANK) if text else ""


def _id_arrays(found: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, found)])
    flat = np.concatenate(found) if found else np.empty(0, "<u4")
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.astype(np.int32)))


def _encode_short(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids and the text decoded from them; one function does both, so a task needs one Python worker."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_file)
        for batch in batches:
            for portion in in_portions(batch.to_pydict(), "text", 1_000_000) if batch.num_rows else ():
                found = [model.encode(marked(text or "")) for text in portion["text"]]
                columns = [pa.array(portion["doc_id"], pa.int64()), _id_arrays(found), pa.array(map(model.decode, found), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"])
        model.known = first_words(model.known)

    return docs.mapInArrow(run, "doc_id bigint, ids array<int>, text string")


def _encode_giant(docs: DataFrame, model_file: str, chunk: int) -> DataFrame:
    """Encode long documents chunk by chunk; chunks of one document may lie on any executor."""
    marks = F.concat(F.lit(BLANK), F.translate("text", " ", BLANK))
    whole = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), marks.alias("text"))
    # The first word start in every stretch of ``chunk`` characters but the first, if it has one.
    heads = (
        f"transform(sequence(1, length(text) DIV {chunk}),"
        f" i -> split(substring(text, i * {chunk} + 1, {chunk}), '{WORD_START.pattern}', 2))"
    )
    cuts = f"filter(transform({heads}, (s, i) -> IF(size(s) = 2, (i + 1) * {chunk} + length(s[0]), 0)), c -> c > 0)"
    edges = f"concat(array(0), {cuts}, array(length(text)))" if load_model(model_file).one_word else "array(0, length(text))"
    chunks = whole.withColumn("edges", F.expr(edges)).select("doc_id", "row", F.expr(
        "posexplode(transform(sequence(1, size(edges) - 1),"
        " i -> substring(text, edges[i - 1] + 1, edges[i] - edges[i - 1]))) AS (place, part)"
    ))

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        model = load_model(model_file)
        return pd.Series([model.encode(text).astype(np.int32) for text in texts], dtype=object)

    ids = chunks.repartition("row", "place").select("doc_id", "row", "place", encoded("part").alias("ids"))
    return ids.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("place", "ids"))), lambda x: x["ids"])).alias("ids"),
    ).select("doc_id", "ids")


def encode_and_decode(docs: DataFrame, model_file: str, chunk: int = CHUNK) -> DataFrame:
    """doc_id, the piece ids of every document, and the ``text`` decoded from them."""
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    giant = F.coalesce(F.length("text") >= 2 * chunk, F.lit(False))
    return _encode_short(docs.where(~giant), model_file).union(
        decode_documents(_encode_giant(docs.where(giant), model_file, chunk), model_file)
    )


def encode_documents(docs: DataFrame, model_file: str, chunk: int = CHUNK) -> DataFrame:
    """doc_id and the piece ids of every document."""
    return encode_and_decode(docs, model_file, chunk).select("doc_id", "ids")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids and the decoded ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = part.column("ids")
                ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
                texts = [model.decode(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.mapInArrow(run, "doc_id bigint, ids array<int>, text string")


def encoded_documents(docs: DataFrame) -> DataFrame:
    """doc_id, piece ids, their number, and the size and checksum of the text decoded from them."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_decode(docs, model_file).select(
        "doc_id", "ids", F.size("ids").alias("n_pieces"), F.length("text").alias("decoded_chars"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with a checksum of the decoded text."""
    return encoded_documents(load_documents(spark, base_dir))
