"""Score texts with a hashed maximum-entropy language model.

The model predicts a token in two steps: its class, and then the word within the class. Classes are made of words with
the same last letters, which tell much of a word's language and grammatical form. Each step is a softmax over 32
outcomes: the classes, or the 31 most frequent words of a class and all others together. Its features are the word
before, the two words before as a pair, the word before the last (a skip), and both their classes. They are hashed into
the rows of one table of weights. Weights only say how a history departs from plain counts: without any, the model is
the unigram model of its corpus. The words outside the 31 share their part by their counts.

Training takes one pass over all texts, in a few rounds. In each, every task improves a copy of the weights by gradient
steps on its own texts. The copies are then averaged row by row, weighted by how often each task used a row.

Counts of frequent words are broadcast, up to a fixed number. Those of all other words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.common import ROW_KEY, fold_of, read_table
from postlens.llm.tokens import scramble, word_codes
from postlens.sources.stages import keep

#: Outcomes of each step; the low bits of a word's code hold its class.
OUTCOMES = 32
OTHERS, CLASS_BITS = OUTCOMES - 1, np.uint64(OUTCOMES - 1)
#: Rows of the table of weights, of a block that travels as one, and tokens of a gradient step.
ROWS, BLOCK, STEP = 1 << 16, 1 << 12, 1 << 12
ROUNDS, RATE = 3, 0.5
#: Bytes of text that are turned into tokens at a time, and partitions that one training task goes through at most, unless
#: there are fewer tasks than cores.
PART, PARTITIONS = 1 << 21, 8
#: Words whose counts are broadcast.
MOST_FREQUENT = 1 << 19
#: Added to every count.
SMOOTHING = 0.1
#: The token that ends every text.
END = np.uint64(0)
SCORED = ("held_out boolean, n_tokens long, n_known long, base_score double, score double, codes array<long>, "
          "times array<long>")


def token_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the tokens of several texts, one text after the other, and the end of each text among them."""
    buffer = b"\n".join(texts).lower()  # of bytes, this changes A-Z alone
    codes, begin, end = word_codes(buffer)
    letters = np.frombuffer(buffer, np.uint8)
    endings = letters[end - 1].astype(np.uint64) << np.uint64(8) | letters[np.maximum(end - 2, begin)]
    codes = codes & ~CLASS_BITS | scramble(endings + np.uint64(1)) & CLASS_BITS
    stops = np.searchsorted(begin, np.cumsum([len(t) + 1 for t in texts]))
    return np.insert(codes, stops, END), stops + np.arange(1, len(texts) + 1)


@dataclass
class Lexicon:
    """Frequent words in the order of their codes, and what is known of all words together.

    places: a word's outcome in its class. priors: log shares of the classes (row 0) and of the outcomes of each class.
    others: smoothed number of tokens per class outside its 31 words. total: the same for all tokens.
    """

    codes: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    priors: np.ndarray
    others: np.ndarray
    total: float

    @classmethod
    def build(cls, codes: np.ndarray, counts: np.ndarray, tokens: np.ndarray, words: np.ndarray) -> Lexicon:
        """From frequent words with their counts, and the number of tokens and different words of every class."""
        classes = (codes & CLASS_BITS).astype(np.int64)
        order = np.lexsort((codes, -counts, classes))
        first = np.searchsorted(classes[order], np.arange(OUTCOMES))
        places = np.empty(len(codes), np.int64)
        places[order] = np.minimum(np.arange(len(codes)) - first[classes[order]], OTHERS)
        own = np.zeros((OUTCOMES, OUTCOMES))
        alone = places < OTHERS
        own[classes[alone], places[alone]] = counts[alone]
        others = tokens - own.sum(1) + SMOOTHING * (words - (own > 0).sum(1) + 1)
        own[:, OTHERS] = others
        shares = np.vstack((own.sum(1), own))
        priors = np.log(np.maximum(shares / shares.sum(1, keepdims=True), 1e-30)).astype(np.float32)
        by_code = np.argsort(codes)
        return cls(codes[by_code], counts[by_code], places[by_code], priors, others,
                   float(tokens.sum() + SMOOTHING * (words.sum() + 1)))

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and place of each token; 0 and OTHERS for words that aren't frequent."""
        if not len(self.codes):
            return np.zeros(len(codes), np.int64), np.full(len(codes), OTHERS)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[at] == codes
        return np.where(known, self.counts[at], 0), np.where(known, self.places[at], OTHERS)

    def priors_of(self, classes: np.ndarray) -> np.ndarray:
        """Priors of the first step of all tokens, and then of their second."""
        return self.priors.take(np.concatenate((np.zeros(len(classes), np.int64), classes + 1)), axis=0)

    def only_predicted(self) -> Lexicon:
        """The lexicon without the words that no softmax tells apart."""
        alone = self.places < OTHERS
        return Lexicon(self.codes[alone], self.counts[alone], self.places[alone], self.priors, self.others, self.total)


def features(codes: np.ndarray, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of weights for both steps of the tokens begin:end, and the tokens' classes."""
    history = np.concatenate((np.full(max(0, 2 - begin), END), codes[max(0, begin - 2):end - 1]))
    earlier, before = history[:-1], history[1:]
    earlier = np.where(before == END, END, earlier)  # not into the text before
    pair = before * np.uint64(0x9E3779B97F4A7C15) + earlier
    classes = (before & CLASS_BITS) << np.uint64(5) | earlier & CLASS_BITS
    kinds = np.arange(1, 5, dtype=np.uint64) << np.uint64(60)
    hashed = scramble(np.stack((before, pair, earlier, classes), axis=1) + kinds)
    own = codes[begin:end] & CLASS_BITS
    within = scramble(hashed + (own + np.uint64(1))[:, None] * np.uint64(0xD6E8FEB86659FD93))
    return (np.concatenate((hashed, within)) >> np.uint64(48)).astype(np.uint16), own.astype(np.int64)


def chances(weights: np.ndarray, rows: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """Probability of every outcome."""
    sums = weights.take(rows[:, 0], axis=0)
    sums += priors
    for column in range(1, rows.shape[1]):
        sums += weights.take(rows[:, column], axis=0)
    np.exp(np.minimum(sums, 80, out=sums), out=sums)
    sums /= (sums @ np.ones(OUTCOMES, np.float32))[:, None]
    return sums


def sums_of_groups(values: np.ndarray, members: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of the values of each group, whose members are listed from `first` on.

    Groups of about the same size are summed together, by halves. This is much faster than one sum after the other.
    """
    values = np.vstack((values, np.zeros((1, values.shape[1]), values.dtype)))  # the last one fills groups up
    sums, halvings = np.empty((len(first), values.shape[1]), values.dtype), np.ceil(np.log2(sizes)).astype(np.int64)
    for times in np.unique(halvings):
        chosen, width = np.flatnonzero(halvings == times), 1 << int(times)
        place = np.arange(width)
        at = np.minimum(first[chosen][:, None] + place, len(members) - 1)
        part = values.take(np.where(place < sizes[chosen][:, None], members[at], len(values) - 1), axis=0)
        while width > 1:
            width //= 2
            part = part[:, :width] + part[:, width:]
        sums[chosen] = part[:, 0]
    return sums


def train(weights: np.ndarray, texts: Iterator[list[bytes]], lexicon: Lexicon, rate: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights after gradient steps on all texts, and how often each row was used."""
    weights, uses, spent = weights.copy(), np.zeros(ROWS, np.float32), np.ones(ROWS, np.float32)
    for part in texts:
        codes, _ = token_codes(part)
        for begin in range(0, len(codes), STEP):
            end = min(len(codes), begin + STEP)
            rows, classes = features(codes, begin, end)
            outcomes = np.concatenate((classes, lexicon.find(codes[begin:end])[1]))
            slopes = chances(weights, rows, lexicon.priors_of(classes))
            np.negative(slopes, out=slopes)
            slopes[np.arange(len(slopes)), outcomes] += 1
            order = np.argsort(rows, axis=None, kind="stable")
            used, first, times = np.unique(rows.ravel()[order], return_index=True, return_counts=True)
            sums = sums_of_groups(slopes, order // rows.shape[1], first, times)
            uses[used] += times
            spent[used] += np.einsum("ij,ij->i", sums, sums)
            sums *= (rate / np.sqrt(spent[used]))[:, None]
            sums += weights.take(used, axis=0)
            weights[used] = sums
    return weights, uses


def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Changes of each block of weights, averaged over the tasks by their uses."""
    sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for block, uses, changes in batch.itertuples(index=False):
            uses = np.frombuffer(uses, np.float32)[:, None]
            total, weighted = sums.setdefault(block, (np.zeros((BLOCK, 1)), np.zeros((BLOCK, OUTCOMES))))
            total += uses
            weighted += uses * np.frombuffer(changes, np.float16).reshape(BLOCK, OUTCOMES)
    found = [(block, (weighted / np.maximum(total, 1)).astype(np.float32).tobytes()) for block, (total, weighted) in sums.items()]
    yield pd.DataFrame(found, columns=["block", "changes"])


def texts_of(batches: Iterator[pd.DataFrame]) -> Iterator[list[bytes]]:
    """Texts in parts of about PART bytes, so that memory doesn't depend on the size of a batch."""
    for batch in batches:
        part, size = [], 0
        for text in batch["text"]:
            part.append(b"" if text is None else bytes(text))
            size += len(part[-1])
            if size >= PART:
                yield part
                part, size = [], 0
        if part:
            yield part


def count_words(documents: DataFrame) -> DataFrame:
    """code and n of every different token. Only the counts of whole batches are shuffled."""
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in texts_of(batches):
            codes, counts = np.unique(token_codes(texts)[0], return_counts=True)
            yield pd.DataFrame({"code": codes.view(np.int64), "n": counts})

    counted = documents.select(F.col("text").cast("binary")).mapInPandas(of_batches, "code long, n long")
    return keep(counted.groupBy("code").agg(F.sum("n").alias("n")))


def build_lexicon(counts: DataFrame, most: int) -> Lexicon:
    """The lexicon of at most `most` frequent words. Words with about the same count are in or out together."""
    level = F.floor(F.log2("n") * 8)
    sizes = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    fits = np.cumsum([row["count"] for row in sizes]) <= most
    lowest = min((row.level for row, fit in zip(sizes, fits, strict=True) if fit), default=1 << 10)
    frequent = counts.where(level >= lowest).select("code", "n").toArrow()
    tokens, words = np.zeros(OUTCOMES), np.zeros(OUTCOMES)
    for row in counts.groupBy(F.col("code").bitwiseAND(OUTCOMES - 1).alias("own")).agg(F.sum("n"), F.count("*")).collect():
        tokens[row[0]], words[row[0]] = row[1], row[2]
    return Lexicon.build(frequent["code"].to_numpy().view(np.uint64), frequent["n"].to_numpy(), tokens, words)


def learn_weights(documents: DataFrame, lexicon: Lexicon, rounds: int = ROUNDS) -> np.ndarray:
    """Weights learned from all documents. Each round takes its share of them.

    Few long tasks learn more than many short ones. There is one per core, and more only where that would be too long.
    """
    context = documents.sparkSession.sparkContext
    tasks = max(context.defaultParallelism, -(-documents.rdd.getNumPartitions() // PARTITIONS))
    weights, words = np.zeros((ROWS, OUTCOMES), np.float32), context.broadcast(lexicon.only_predicted())
    for number in range(rounds):
        shared = context.broadcast(weights)

        def of_batches(batches: Iterator[pd.DataFrame], shared=shared, rate: float = RATE / (number + 1)) -> Iterator[pd.DataFrame]:
            new, uses = train(shared.value, texts_of(batches), words.value, rate)
            changes = (new - shared.value).astype(np.float16)
            yield pd.DataFrame([(at // BLOCK, uses[at:at + BLOCK].tobytes(), changes[at:at + BLOCK].tobytes())
                                for at in range(0, ROWS, BLOCK)], columns=["block", "uses", "changes"])

        own = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == number).select(F.col("text").cast("binary"))
        changes = own.coalesce(tasks).mapInPandas(of_batches, "block int, uses binary, changes binary")
        weights = weights.copy()
        for block, change in changes.repartition("block").mapInPandas(average, "block int, changes binary").collect():
            weights[block * BLOCK:(block + 1) * BLOCK] += np.frombuffer(change, np.float32).reshape(BLOCK, OUTCOMES)
        shared.unpersist()
    return weights


def score_texts(texts: list[bytes], lexicon: Lexicon, weights: np.ndarray) -> dict[str, list | np.ndarray]:
    """Scores of several texts, as if no word beyond the lexicon had been seen, and these words with their numbers."""
    codes, ends = token_codes(texts)
    starts = np.concatenate(([0], ends[:-1]))
    counts, places = lexicon.find(codes)
    logs = np.log10(counts + SMOOTHING)
    model = np.where(places == OTHERS, logs - np.log10(lexicon.others)[(codes & CLASS_BITS).astype(np.int64)], 0)
    for begin in range(0, len(codes), STEP):
        end = min(len(codes), begin + STEP)
        rows, classes = features(codes, begin, end)
        likely, size = chances(weights, rows, lexicon.priors_of(classes)), np.arange(end - begin)
        model[begin:end] += np.log10(likely[size, classes]) + np.log10(likely[size + end - begin, places[begin:end]])
    rare = np.flatnonzero(counts == 0)
    text = np.searchsorted(ends, rare, "right")
    order = np.lexsort((codes[rare], text))
    rare, text = codes[rare][order], text[order]
    new = np.flatnonzero(np.concatenate(([True], (rare[1:] != rare[:-1]) | (text[1:] != text[:-1])))[:len(rare)])
    times, cuts = np.diff(new, append=len(rare)), np.searchsorted(text[new], np.arange(1, len(texts)))
    return {"n_tokens": ends - starts, "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(logs - np.log10(lexicon.total), starts), "score": np.add.reduceat(model, starts),
            "codes": np.split(rare[new].view(np.int64), cuts), "times": np.split(times, cuts)}


def language_model_scores(documents: DataFrame, folds: int = 10, most_frequent: int = MOST_FREQUENT) -> DataFrame:
    """Log10 probability of every text: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from all documents but those of fold 0, which are held_out. Tokens are lower-case words and one end.
    n_known counts tokens that occur among the train_tokens. base_score is the probability by smoothed counts alone. A
    NULL or empty text has only its end. Repeated rows are learned from and scored each. Without any text to learn from,
    all scores are those of a corpus without tokens. An empty table gives an empty result. Counts of up to `most_frequent`
    words are broadcast; the result doesn't depend on it.
    """
    held_out = F.coalesce(fold_of(F.col("doc_id"), folds) == 0, F.lit(False))
    training = documents.where(~held_out)
    counts = count_words(training)
    lexicon = build_lexicon(counts, most_frequent)
    weights = learn_weights(training, lexicon)
    context = documents.sparkSession.sparkContext
    model = context.broadcast((lexicon, weights))

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for texts in texts_of(iter([batch])):
                own = batch.iloc[at:at + len(texts)][["doc_id", "held_out"]]
                yield own.assign(**score_texts(texts, *model.value))
                at += len(texts)

    rows = documents.select(F.col("doc_id").cast("string"), F.col("text").cast("binary"), held_out.alias("held_out"))
    scored = keep(rows.mapInPandas(of_batches, f"doc_id string, {SCORED}").withColumn(ROW_KEY, F.monotonically_increasing_id()))
    rare = scored.select(ROW_KEY, F.explode(F.arrays_zip("codes", "times")).alias("word")).select(ROW_KEY, "word.*")
    more = F.col("times") * (F.log10(F.col("n") + SMOOTHING) - F.log10(F.lit(SMOOTHING)))
    found = rare.join(counts, rare["codes"] == counts["code"]).groupBy(ROW_KEY).agg(
        F.sum("times").alias("seen"), F.sum(more).alias("more"))
    tokens = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    seen, more = (F.coalesce(c, F.lit(0)) for c in ("seen", "more"))
    return scored.join(found, ROW_KEY, "left").select(
        F.col("doc_id").cast("long").alias("doc_id"), "held_out", "n_tokens", (F.col("n_known") + seen).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents."""
    return language_model_scores(read_table(spark, data_dir, "documents"))
