"""Scores documents with word counts and a gated recurrent language model, both learned from the corpus.

Counts cover every training document.  The network knows the most frequent
words, more of them the more distinct words the corpus has; the probability it
gives to all others is shared out among them by their counts, so every text,
with words never seen too, gets a proper probability.  Each task trains on its
own training documents from the same start, and the weights are averaged by the
number of words behind them.

Null and empty texts consist of the end alone.  Without any training document
all words are equally unknown.  An empty table has no scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import gated_model as gated
from tidemark.llm.documents import in_portions, load_documents, map_texts, remainder, stored

#: Words whose counts every task holds, at most; the counts of rarer ones are joined.
FREQUENT = 1 << 17
#: The network knows the number of distinct words, raised to this power.
KNOWN_POWER = 0.6
#: Words run through the network at once, unless one text has more.
BATCH_WORDS = 1_000_000
#: Weights that are averaged in one row.
ROW_WEIGHTS = 1 << 16
#: Stands for the end of a text; no word can hold a blank.
END_WORD = " "
SMOOTHING = 0.1


def coded_words(texts: list[str | None]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, each word's place among them, and where each text ends."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array([text or "" for text in texts], pa.string())))
    coded = split.flatten().dictionary_encode()
    codes, ends = coded.indices.to_numpy(), split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
    # White space at either end of a text makes an empty word.
    blank = pc.index(coded.dictionary, "").as_py()
    if blank >= 0:
        real = codes != blank
        codes, ends = codes[real], np.append(0, np.cumsum(real))[ends]
    return coded.dictionary, codes, ends


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, the ends included."""

    def per_portion(columns):
        words, codes, ends = coded_words(columns["text"])
        n = np.bincount(codes, minlength=len(words))
        found = words.to_numpy(zero_copy_only=False)[n > 0].tolist()
        return {"word": [*found, END_WORD], "n": [*n[n > 0].tolist(), len(ends)]}

    return map_texts(docs.select("text"), per_portion, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = FREQUENT) -> list[tuple[str, int]]:
    """The most frequent words with their counts, ``most`` at most, cut where counts fall by an eighth of an octave."""
    level, lowest = F.floor(8 * F.log2("n")).alias("level"), None
    for row in counts.groupBy(level).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        most -= row.words
        if most < 0:
            break
        lowest = row.level
    if lowest is None:
        return []
    found = counts.withColumn("level", level).where(F.col("level") >= lowest).collect()
    return sorted(((row.word, row.n) for row in found), key=lambda pair: (-pair[1], pair[0]))


class Numbering:
    """Numbers of the frequent words: their place by falling count."""

    def __init__(self, frequent: list[tuple[str, int]], total: int, distinct: int):
        inner = [(word, n) for word, n in frequent if word != END_WORD]
        self.words = pa.array([word for word, _ in inner], pa.string())
        self.counts = np.array([n for _, n in inner] + [0], np.float64)
        self.end_count = dict(frequent).get(END_WORD, 0)
        self.mass = total + SMOOTHING * (distinct + 1)
        self.network_words = max(4, round(distinct ** (KNOWN_POWER / 2))) ** 2
        own = self.counts[:-1][: self.network_words - 2]
        self.network_counts = np.zeros(self.network_words)
        self.network_counts[gated.END], self.network_counts[2 : 2 + len(own)] = self.end_count, own
        self.network_counts[gated.OTHER] = max(total - self.network_counts.sum(), 0)
        #: Smoothed count of all words that the network does not know.
        self.other_mass = self.mass - (self.end_count + own.sum() + SMOOTHING * (len(own) + (self.end_count > 0)))

    def places(self, words: pa.Array) -> np.ndarray:
        """Place of each word among the frequent ones, -1 for others."""
        return pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().astype(np.int64)

    def for_network(self, places: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The network's word numbers with an END behind each text, and where the texts end now."""
        inside = (places >= 0) & (places < self.network_words - 2)
        return np.insert(np.where(inside, places + 2, gated.OTHER), ends, gated.END), ends + np.arange(1, len(ends) + 1)


def _together(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One array of words and one of ends from several."""
    shifts = np.cumsum([0, *(len(words) for words, _ in parts)])
    return np.concatenate([words for words, _ in parts]), np.concatenate([e + s for (_, e), s in zip(parts, shifts)])


def train(docs: DataFrame, numbering) -> dict[str, np.ndarray]:
    """The network after one pass over all documents; ``numbering`` is a broadcast Numbering."""
    start = gated.new_model(numbering.value.network_counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = numbering.value
        model = gated.new_model(own.network_counts)
        squares = gated.first_squares(model)
        parts, held, total = [], 0, 0
        for batch in batches:
            for portion in in_portions(batch.to_pydict(), "text") if batch.num_rows else ():
                words, codes, ends = coded_words(portion["text"])
                parts.append(own.for_network(own.places(words)[codes], ends))
                held += len(parts[-1][0])
                if held >= BATCH_WORDS:
                    gated.run(model, *_together(parts), squares)
                    parts, held, total = [], 0, total + held
        if parts:
            gated.run(model, *_together(parts), squares)
            total += held
        if total:
            flat = np.concatenate([value.ravel() for value in model.values()])
            for row, at in enumerate(range(0, len(flat), ROW_WEIGHTS)):
                yield pa.RecordBatch.from_pydict({"row": [row], "n": [total], "weights": [flat[at : at + ROW_WEIGHTS].tobytes()]})

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Weighted means of equally numbered rows, which come one after another."""
        last, total, sums = None, 0, None
        for batch in batches:
            for row, n, weights in zip(*(batch.column(name).to_pylist() for name in ("row", "n", "weights"))):
                if row != last and last is not None:
                    yield pa.RecordBatch.from_pydict({"row": [last], "weights": [(sums / total).astype("f4").tobytes()]})
                if row != last:
                    last, total, sums = row, 0, 0.0
                total, sums = total + n, sums + n * np.frombuffer(weights, "f4").astype(np.float64)
        if last is not None:
            yield pa.RecordBatch.from_pydict({"row": [last], "weights": [(sums / total).astype("f4").tobytes()]})

    trained = docs.select("text").mapInArrow(run, "row bigint, n bigint, weights binary")
    averaged = trained.repartition("row").sortWithinPartitions("row").mapInArrow(average, "row bigint, weights binary")
    # One network, whatever the number of tasks.
    found = [bytes(row.weights) for row in sorted(averaged.collect())]
    if not found:
        return start
    ends = np.cumsum([value.size for value in start.values()])
    parts = np.split(np.frombuffer(b"".join(found), "f4"), ends[:-1])
    return {name: part.reshape(value.shape) for (name, value), part in zip(start.items(), parts)}


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Per document: n_tokens, n_known, train_tokens, base_score (word counts only) and score (the network's).

    Scores are log10 probabilities of the whole text with its end.
    """
    spark = docs.sparkSession
    counts = stored(word_counts(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    numbering = spark.sparkContext.broadcast(Numbering(frequent_words(counts), total, distinct))
    model = spark.sparkContext.broadcast(train(training, numbering))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = numbering.value
        to_other = np.log10(own.mass / own.other_mass)
        end_log = np.log10((own.end_count + SMOOTHING) / own.mass)
        columns, parts, held = [], [], 0

        def scored():
            logs = gated.run(model.value, *(together := _together(parts))) / np.log(10)
            table = pa.concat_tables(columns)
            score = table["in_other"].to_numpy() + np.add.reduceat(logs.astype(np.float64), np.append(0, together[1][:-1]))
            return table.drop_columns("in_other").append_column("score", pa.array(score)).select(names).combine_chunks().to_batches()

        for batch in batches:
            for portion in in_portions(batch.to_pydict(), "text") if batch.num_rows else ():
                words, codes, ends = coded_words(portion["text"])
                of_word = own.places(words)
                # A rare word's own count is joined later; until then it has none.
                log = np.where(of_word < 0, -np.log10(own.mass), np.log10((own.counts[of_word] + SMOOTHING) / own.mass))
                other = (of_word < 0) | (of_word >= own.network_words - 2)
                starts = np.append(0, ends[:-1])

                def sums(values):
                    running = np.append(0, np.cumsum(values[codes], dtype=np.float64))
                    return running[ends] - running[starts]

                n_rare = sums(of_word < 0).astype(np.int64)
                rare = pa.array(codes[(of_word < 0)[codes]])
                columns.append(pa.table({
                    "doc_id": pa.array(portion["doc_id"], pa.int64()), "n_tokens": ends - starts + 1,
                    "n_known": ends - starts - n_rare + (own.end_count > 0), "base": sums(log) + end_log,
                    "in_other": sums(np.where(other, log + to_other, 0)),
                    "rare": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_rare)), pa.int32()), words.take(rare)),
                }))
                parts.append(own.for_network(of_word[codes], ends))
                held += len(codes)
                if held >= BATCH_WORDS:
                    yield from scored()
                    columns, parts, held = [], [], 0
        if parts:
            yield from scored()

    names = ["doc_id", "n_tokens", "n_known", "base", "score", "rare"]
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base double, score double, rare array<string>"
    first = stored(
        docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)
        .withColumn("row", F.monotonically_increasing_id()), "text-scores",
    )
    rest = (
        first.select("row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("logs"), F.count("n").alias("known"))
    )
    logs = F.coalesce("logs", F.lit(0.0))
    return first.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), (F.col("base") + logs).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of all documents; a tenth of the ids is held out from learning."""
    docs = load_documents(spark, base_dir)
    return score_documents(docs, docs.where(F.coalesce(remainder("doc_id", 10), F.lit(1)) != 0)).select(
        "doc_id", (remainder("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score",
    )
