"""Language identification: known words first, then ever shorter character n-grams.

A word seen in training is judged by its frequency in each language. An unseen
word is judged by its longest character n-grams that were seen, then by
shorter ones. A text gets the language that its words favour together.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNDETERMINED = "und"
#: Labelled texts of each language that a model learns from, about; chosen by a hash of their id.
TRAINING_TEXTS = 500
LONGEST_NGRAM = 5

_WORD = re.compile(r"[^\W\d_]+")
#: Added to every frequency (per million words), so that an unseen one counts little but not without end.
_SMOOTHING = 1.0
#: Unseen words that a task remembers before it starts anew.
_REMEMBERED = 500_000


def _has_letter(word: str) -> bool:
    """False for runs of other number signs, such as a raised 2."""
    return any(c.isalpha() for c in word)


def _ngrams(word: str, size: int) -> list[str]:
    marked = f"^{word}$"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def _favour(counts: dict[str, np.ndarray], n_languages: int) -> tuple[dict[str, int], np.ndarray]:
    """Row numbers and the log share that each language has in a key's relative frequency."""
    table = np.array(list(counts.values()), np.float64).reshape(len(counts), n_languages)
    rates = table / np.maximum(table.sum(0), 1) * 1e6 + _SMOOTHING
    return {key: i for i, key in enumerate(counts)}, np.log(rates / rates.sum(1, keepdims=True))


class LanguageModel:
    """Log frequencies of words and character n-grams in each language."""

    def __init__(self, word_counts: list[tuple[str, str, int]]):
        self.languages = sorted({lang for lang, _, _ in word_counts})
        column = {lang: i for i, lang in enumerate(self.languages)}
        words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(column)))
        ngrams: list[dict[str, np.ndarray]] = [defaultdict(lambda: np.zeros(len(column))) for _ in range(LONGEST_NGRAM)]
        for lang, word, n in word_counts:
            words[word][column[lang]] += n
            for size in range(1, LONGEST_NGRAM + 1):
                for ngram in _ngrams(word, size):
                    ngrams[size - 1][ngram][column[lang]] += n
        self.words, self.word_scores = _favour(words, len(column))
        self.ngrams = [_favour(x, len(column)) for x in ngrams]

    def unseen(self, word: str) -> np.ndarray:
        """Scores of a word by the longest n-grams that are known."""
        for size in range(LONGEST_NGRAM, 0, -1):
            rows, scores = self.ngrams[size - 1]
            known = [rows[x] for x in _ngrams(word, size) if x in rows]
            if known and size > 1 or len(known) > 2:
                return scores[known].mean(0)
        return np.zeros(len(self.languages))


class _Scorer(dict):
    """Row of each word in a growing table of scores; -1 for a run without a letter."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.model, self.known = model, len(model.words)
        self.scores = np.concatenate([model.word_scores, np.zeros((_REMEMBERED, len(model.languages)))])

    def __missing__(self, word: str) -> int:
        row = -1
        if _has_letter(word):
            row = len(self)
            self.scores[row] = self.model.unseen(word)
        self[word] = row
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        words = _WORD.findall(text.lower()) if text else []
        total = np.zeros(len(self.model.languages))
        found = 0
        for start in range(0, len(words), _REMEMBERED // 2):
            if len(self) > self.known + _REMEMBERED // 2:
                self.clear()
                self.update(self.model.words)
            rows = np.array([self[w] for w in words[start : start + _REMEMBERED // 2]])
            rows = rows[rows >= 0]
            found += len(rows)
            total += self.scores[rows].sum(0)
        if not found or not len(total):
            return UNDETERMINED, 0.0
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            counts.update((lang, word) for word in _WORD.findall(text.lower()))
        counts = Counter({key: n for key, n in counts.items() if _has_letter(key[1])})
        langs, words = zip(*counts) if counts else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(list(counts.values()), pa.int64())], ["lang", "word", "n"])


def train_language_model(labelled: DataFrame, training_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from texts with a known ``lang``; rows without text or lang are left out.

    Of a language with more than ``training_texts`` texts about so many are
    used, with all their words. This bounds the model, which every task holds.
    """
    labelled = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    steps = 1 << 30
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(steps))
    limit = F.lit(steps)
    for lang, n in counts.items():
        if n > training_texts:
            limit = F.when(F.col("lang") == lang, F.lit(int(steps * training_texts / n))).otherwise(limit)
    words = labelled.filter(drawn < limit).select("lang", "text").mapInArrow(_count_words, "lang string, word string, n bigint")
    words = words.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return LanguageModel(sorted(tuple(r) for r in words.collect()))


def detect_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1); ``und`` and 0 for a text that is null or has no letter."""
    kind = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])
    scorers: list[_Scorer] = []

    @F.arrow_udf(kind)
    def predict(texts: pa.Array) -> pa.Array:
        if not scorers:
            scorers.append(_Scorer(model))
        found = [scorers[0].predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], ["lang", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the rows that are not ``held_out`` and predict all: doc_id, held_out, lang_pred, score.

    Predictions see the text alone. A held-out condition that is null counts
    as true. Without any labelled text every language is ``und``. Repeated rows
    are predicted alike; other columns are not used.
    """
    held_out = F.coalesce(held_out, F.lit(True))
    model = train_language_model(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), detect_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def recognised_documents(docs: DataFrame, min_score: float) -> DataFrame:
    """Documents whose language is recognised with at least ``min_score``, with their columns.

    The model learns from the documents' own labels. Null texts, texts without
    a letter and texts that no language fits go.
    """
    model = train_language_model(docs)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    found = docs.select(row, detect_language(F.col("text"), model).alias("found"))
    return found.filter((F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= min_score)).select("row.*")
