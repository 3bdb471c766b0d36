"""Language identification by cross-parsing entropy.

For each language, a suffix automaton of labelled text knows every string that occurs in it. A document is parsed
greedily into the longest phrases that the automaton knows. The better a language fits, the longer its phrases are, so
the language that needs the fewest phrases, normalised by the size of its text, wins. Thousands of stretches of
documents are parsed side by side, one byte of each at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.common import by_document, fold_of, read_table

#: Bounds of the labelled text: documents of a language, bytes of a language, and bytes of all languages together.
#: An automaton has at most two states per byte, so the broadcast tables of any number of languages stay below 0.5 GB.
SAMPLE_DOCUMENTS, SAMPLE_BYTES, ALL_BYTES = 64, 16_384, 1 << 18
#: Bytes of the stretches that are parsed side by side, and stretches at a time.
STRETCH, SIDE_BY_SIDE = 256, 16_384
#: ASCII characters that say nothing about the language. Words stay apart by their white space.
SILENT = bytes(b for b in range(33, 127) if not chr(b).isalpha())


def letters(text: str) -> bytes:
    """The part of a lower-case text that is parsed."""
    return text.encode().translate(None, SILENT)


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of a text. State 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and byte not in moves[state]:
            moves[state][byte] = new
            state = link[state]
        if state >= 0:
            goal = moves[state][byte]
            if length[goal] == length[state] + 1:
                link[new] = goal
            else:
                copy = len(moves)
                moves.append(dict(moves[goal]))
                length.append(length[state] + 1)
                link.append(link[goal])
                link[goal] = link[new] = copy
                while state >= 0 and moves[state].get(byte) == goal:
                    moves[state][byte] = copy
                    state = link[state]
        last = new
    return moves


class PhraseParser:
    """Counts the phrases that each language needs for a text."""

    def __init__(self, texts: dict[str, bytes]) -> None:
        self.languages = sorted(texts)
        known = sorted(set(b"".join(texts.values())))
        self.classes = np.ones(256, np.int32)               # class 0 pads, class 1 is unknown
        self.classes[known] = np.arange(len(known)) + 2
        self.tables = []
        for language in self.languages:
            moves = suffix_automaton(texts[language])
            table = np.full((len(moves), len(known) + 2), -1, np.int32)
            table[:, 0] = np.arange(len(moves))
            for state, out in enumerate(moves):
                for byte, goal in out.items():
                    table[state, self.classes[byte]] = goal
            self.tables.append(table)
        self.scale = np.array([np.log2(len(texts[x]) + 2) for x in self.languages])

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Normalised phrases, text x language. Stretches of long texts are parsed on their own and added up."""
        sizes = np.array([-(-len(t) // STRETCH) for t in texts], dtype=np.int64)
        owners = np.repeat(np.arange(len(texts)), sizes)
        totals = np.zeros((len(texts), len(self.languages)))
        data = np.frombuffer(b"".join(t.ljust(n * STRETCH, b"\0") for t, n in zip(texts, sizes, strict=True)), np.uint8)
        data = data.reshape(-1, STRETCH)
        for at in range(0, len(data), SIDE_BY_SIDE):
            part = data[at:at + SIDE_BY_SIDE]
            columns = np.where(part == 0, 0, self.classes[part]).T.copy()
            for k, table in enumerate(self.tables):
                flat, width = table.reshape(-1), table.shape[1]
                state, count = np.zeros(len(part), np.int32), np.ones(len(part), np.int32)
                for column in columns:
                    following = flat[state * width + column]
                    ended = following < 0
                    count += ended
                    state = np.where(ended, np.maximum(table[0][column], 0), following)
                totals[:, k] += np.bincount(owners[at:at + SIDE_BY_SIDE], count, len(texts))
        return totals * self.scale


def learn(documents: DataFrame) -> PhraseParser:
    """Build automata from a bounded sample of documents per language. Needs doc_id, text and a non-null lang.

    In each of SAMPLE_DOCUMENTS slots of a language, the document with the smallest hash is taken, so no language's
    rows are ever gathered. Their text is used up to SAMPLE_BYTES bytes, less if there are very many languages.
    """
    rows = documents.where("lang is not null and text is not null").withColumn("draw", F.xxhash64("doc_id"))
    slots = rows.groupBy("lang", F.pmod("draw", F.lit(SAMPLE_DOCUMENTS)).alias("slot")).agg(F.min("draw").alias("draw"))
    sample = rows.join(F.broadcast(slots.select("lang", "draw")), ["lang", "draw"]).select(
        "lang", "draw", F.lower(F.substring("text", 1, SAMPLE_BYTES)).alias("text")).toPandas()
    texts = {}
    for language, group in sample.sort_values(["lang", "draw"]).groupby("lang"):
        most = min(SAMPLE_BYTES, ALL_BYTES // sample["lang"].nunique())
        each = 4 * most // len(group)  # several documents, so that no single one makes up the language
        texts[language] = b"\n".join(letters(t)[:each] for t in group["text"])[:most]
    return PhraseParser(texts)


def identify(documents: DataFrame, parser: PhraseParser) -> DataFrame:
    """doc_id, lang_pred and score of every document.

    The score is the lead over the second-best language, from 0 (a tie, which goes to the first by name) to 1. Texts
    that are NULL or have no letter are `und` with score 0, and so is everything if no language was learnt.
    """
    shared = documents.sparkSession.sparkContext.broadcast(parser)

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = shared.value.languages
        for batch in batches:
            known = batch["text"].notna().to_numpy() & bool(names)
            found = pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": "und", "score": 0.0})
            if known.any():
                needed = shared.value.phrases([letters(t) for t in batch["text"][known]])
                best = needed.argmin(axis=1)
                ranked = np.sort(needed, axis=1)
                lead = 1 - ranked[:, 0] / ranked[:, 1] if len(names) > 1 else np.ones(len(needed))
                found.loc[known, "lang_pred"] = np.array(names, dtype=object)[best]
                found.loc[known, "score"] = lead
            yield found

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text"))
    return by_document(documents, [lettered.alias("text")], of_batches, "lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them; `held_out` marks the other quarter."""
    documents = read_table(spark, data_dir, "documents")
    found = identify(documents, learn(documents.where(fold_of(F.col("doc_id"), 4) != 2)))
    return found.select("doc_id", (fold_of(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")
