"""Token ids of whole documents in bit-packed blocks.

A token table is a folder of Parquet files, written by Spark's committer, so a
lost executor leaves no half-written output.  Each row is a block: the ids of
consecutive documents, every id in the fewest bits that hold the vocabulary,
with the documents' end offsets.  Any document's ids can be unpacked on their
own (``unpack`` with a start and stop).

Null texts count as empty and hold the end id only.  Documents are stored in
ascending doc_id order (null first, equal ids by text); an empty table gives an empty file.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.documents import first_words, in_portions, load_documents
from tidemark.session import work_dir

BLOCK_IDS = 1 << 20
#: Texts between blanks whose ids a worker remembers.
MEMORY = 1_000_000
BLOCKS = (
    "shard int, block int, first bigint, bits int, n_ids bigint, doc_ids array<bigint>, ends array<bigint>, payload binary"
)
#: White space that keeps a text from being cut at every blank and line feed.
DOUBLE = ("  ", " \n", "\n ", "\n\n")
OTHER_SPACE = re.compile(r"[^\S \n]")
CUT = re.compile(r"(?<=\S) ")
#: A mark between a letter and white space, which a tokenizer parts from the letter.
ENDINGS = ".,;:!?"
ENDED = rf"(\pL)([{ENDINGS}])(\s|\z)"


class ByteLetters(dict):
    """The letters that stand for a character's UTF-8 bytes in a byte-level vocabulary, for ``str.translate``."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        ((letters, _),) = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        self[code] = letters
        return letters


_encoders: dict = {}


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Store ids in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(spread[:, :bits], bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids number ``start`` to ``stop`` of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(payload, f"<u{bits // 8}", stop - start, start * bits // 8).astype("<u4")
    first = start * bits // 8
    held = np.frombuffer(payload, np.uint8, (stop * bits + 7) // 8 - first, first)
    flat = np.unpackbits(held, bitorder="little")[start * bits - 8 * first :][: (stop - start) * bits]
    wide = np.zeros((stop - start, 32), np.uint8)
    wide[:, :bits] = flat.reshape(-1, bits)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


class Encoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library.

    Such a tokenizer never joins a blank, or a lone line feed, to the text
    before it, so the parts of a text between them are encoded once and
    remembered.  A part stands for itself after a blank; ``\\0`` in front stands
    for a line feed instead, ``\\1`` for nothing.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.bits = max(1, (size - 1).bit_length())
        self.starts = np.array([(self.tokenizer.id_to_token(i) or "")[:1] in ("\u0120", "\u010a") for i in range(size)])
        self.known: dict[str, bytes] = dict(zip(["\1" + mark for mark in ENDINGS], self._each(list(ENDINGS))))
        self.letters = ByteLetters({ord(" "): " "})
        # For words of letters only, which need no search for their parts.
        self.by_word = Tokenizer.from_file(path)
        self.by_word.pre_tokenizer = WhitespaceSplit()

    def _each(self, texts: list[str], tokenizer=None) -> list[bytes]:
        found = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4").tobytes() for encoding in found]

    def _encode_joined(self, blocks: list[list[str]], texts: list[str], tokenizer=None) -> list[str]:
        """Encode parts that were joined to texts, told apart by their first tokens; returns those that can't be."""
        rest = []
        for block, raw in zip(blocks, self._each(texts, tokenizer)):
            cuts = (np.flatnonzero(self.starts[np.frombuffer(raw, "<u4")]) * 4).tolist()
            if len(cuts) == len(block):
                self.known.update(zip(block, map(raw.__getitem__, map(slice, cuts, [*cuts[1:], len(raw)]))))
            else:
                rest += block
        return rest

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts, most of them joined to one text."""
        new = set(parts).difference(self.known)
        words = [part for part in new if part.isalpha()]
        blocks = [words[i : i + 1000] for i in range(0, len(words), 1000)]
        texts = ["\u0120" + " ".join(block).translate(self.letters).replace(" ", " \u0120") for block in blocks]
        rest = self._encode_joined(blocks, texts, self.by_word)
        others = list(new.difference(words))
        blocks, texts = [], []
        for i in range(0, len(others), 1000):
            block = others[i : i + 1000]
            text = (" " + " ".join(block)).replace(" \0", "\n")
            # Only parts that are free of white space come back whole.
            if text.split() == [part.lstrip("\0") for part in block]:
                blocks.append(block)
                texts.append(text)
            else:
                rest += block
        rest += self._encode_joined(blocks, texts)
        self.known.update(zip(rest, self._each([("\n" + p[1:] if p[:1] == "\0" else " " + p) for p in rest])))

    def _simple(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts whose white space is single blanks and line feeds, each between other characters."""
        # A line feed goes in front of each text, so that its first part is like any other line's.
        marked = pc.replace_substring_regex(pa.array(["\n" + text for text in texts], pa.string()), ENDED, "\\1 \1\\2\\3")
        marked = pc.replace_substring(marked, "\n", " \0")
        words = pc.split_pattern(marked, " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        raw = list(map(self.known.__getitem__, distinct))
        lengths = np.fromiter(map(len, raw), np.int64, len(raw)) // 4
        code = coded.indices.to_numpy()
        length, stop = lengths[code], np.cumsum(lengths[code])
        shift = (np.cumsum(lengths) - lengths)[code] - stop + length
        ids = np.frombuffer(b"".join(raw), "<u4")[np.repeat(shift, length) + np.arange(stop[-1])]
        ends = stop[words.offsets.to_numpy()[1:] - 1].tolist()
        # Each text begins with an empty part, which has the id of a blank, and the line feed.
        return [ids[start + 2 : end] for start, end in zip([0, *ends], ends)]

    def _spaced(self, text: str) -> np.ndarray:
        """Ids of a text with other white space, cut at the blanks behind words."""
        first, *rest = CUT.split(text) if "\0" not in text and "\1" not in text else [text]
        self._learn(rest)
        return np.frombuffer(self._each([first])[0] + b"".join(map(self.known.__getitem__, rest)), "<u4")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.known) > MEMORY:
            self.known = first_words(self.known, MEMORY // 2)
        texts = [text or "" for text in texts]
        simple = [
            text != "" and "\0" not in text and "\1" not in text and not text[0].isspace() and not text[-1].isspace()
            and not any(pair in text for pair in DOUBLE) and not OTHER_SPACE.search(text) for text in texts
        ]
        found = iter(self._simple(list(compress(texts, simple))) if any(simple) else ())
        return [next(found) if easy else self._spaced(text) for text, easy in zip(texts, simple)]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every document, append ``end_id``, and write the token table at ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer_file) or _encoders.setdefault(tokenizer_file, Encoder(tokenizer_file))
        end = np.array([end_id], "<u4")
        shard, block, first, held, ids, doc_ids = TaskContext.get().partitionId(), 0, 0, 0, [], []

        def flush():
            ends = np.cumsum([len(x) for x in ids])
            row = {
                "shard": shard, "block": block, "first": first, "bits": encoder.bits, "n_ids": int(ends[-1]),
                "doc_ids": doc_ids, "ends": ends.tolist(), "payload": pack(np.concatenate(ids), encoder.bits),
            }
            types = (pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

        for batch in batches:
            for portion in in_portions(batch.to_pydict(), "text") if batch.num_rows else ():
                for doc_id, found in zip(portion["doc_id"], encoder.encode(portion["text"])):
                    ids.append(np.concatenate([found, end]))
                    doc_ids.append(doc_id)
                    held += len(found) + 1
                    if held >= BLOCK_IDS:
                        yield flush()
                        block, first, held, ids, doc_ids = block + 1, first + held, 0, [], []
        if ids:
            yield flush()
        encoder.known = first_words(encoder.known)

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id", F.xxhash64("text"))
    ordered.sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(run, BLOCKS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token table: doc_id, start (ids before it in the table), and its ids' count and crc32."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per shard; the blocks carry their own offsets within it.
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("shard_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                b = {name: batch.column(name)[row] for name in batch.schema.names}
                ends, bits, payload = b["ends"].as_py(), b["bits"].as_py(), b["payload"].as_py()
                starts = [0, *ends[:-1]]
                ids = unpack(payload, bits, 0, ends[-1])
                yield pa.RecordBatch.from_arrays([
                    b["doc_ids"].values, pa.array([b["shard"].as_py()] * len(ends), pa.int32()),
                    pa.array([b["first"].as_py() + s for s in starts], pa.int64()),
                    pa.array([e - s for s, e in zip(starts, ends)], pa.int64()),
                    pa.array([zlib.crc32(ids[s:e].tobytes()) for s, e in zip(starts, ends)], pa.int64()),
                ], ["doc_id", "shard", "place", "n_tokens", "ids_crc32"])

    read = blocks.mapInArrow(run, "doc_id bigint, shard int, place bigint, n_tokens bigint, ids_crc32 bigint")
    return read.join(offsets, "shard").select(
        "doc_id", (F.col("shard_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as a token table, read it back, and return each document's place and checksum."""
    path = f"{work_dir(spark, 'tokens')}/table"
    write_tokens(load_documents(spark, base_dir), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
    return read_tokens(spark, path)
