"""Score texts for toxicity after undoing what hides words from filters.

Writers disguise words by look-alike characters, by blanks or marks between the
letters and by repeating letters. Each suspicious stretch becomes a lattice of
what its characters may stand for, and the Viterbi path that a character model
of the corpus finds likeliest restores it. Words of the restored text, and
their beginnings, then count as evidence as far as labelled texts bear it out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters that the character model tells apart; anything else ends a word.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿœ"
#: What each look-alike may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c",
}
_N = len(LETTERS) + 1
_CODES = np.zeros(0x180, dtype=np.int64)
_CODES[[ord(c) for c in LETTERS]] = np.arange(1, _N)
_CODE = {c: i + 1 for i, c in enumerate(LETTERS)}

_MARKS = r"[ .\-_*]"
_SPACED = re.compile(rf"(?<!\w)[^\W\d_](?:{_MARKS}[^\W_]){{3,}}(?!\w)")  # i d i o t, i-d-1-o-t
_SPACED_END = re.compile(rf"(?:{_MARKS}[^\W_]){{3}}(?!\w)")  # every spaced word ends so, and this is found faster
_DISGUISED = re.compile(
    r"[\w@$!|+€(]*(?:[^\W\d_][013457-9@$|+€(!](?=[^\W_@$|+€(!])|^[013457-9@$|+€(!]+(?=[^\W\d_]{2}))[\w@$!|+€(]*"  # id1ot, @ss
    r"|\w*([^\W\d_])\1\1\w*"  # idiooot
)
_WORD = re.compile(r"[^\W\d_]+")
_SUBSTITUTED, _DOUBLED, _KEPT = -1.0, -1.5, 500_000


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each three letters follow each other, over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_N**3, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                points = np.frombuffer((text or "").lower().encode("utf-32-le"), "<u4")
                codes = _CODES[np.where(points < len(_CODES), points, 0)]
                if len(codes) > 2:
                    total += np.bincount((codes[:-2] * _N + codes[1:-1]) * _N + codes[2:], minlength=_N**3)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"letters": found, "n": total[found]})

    counts = np.zeros(_N**3, dtype=np.int64)
    rows = docs.select("text").mapInPandas(count, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n"))
    found = rows.toPandas()  # one row at most for each three letters of the alphabet
    counts[found["letters"].to_numpy(np.int64)] = found["n"]
    return counts.reshape(_N, _N, _N)


class Restorer:
    """Decodes disguised words under a character model."""

    def __init__(self, counts: np.ndarray):
        smooth = counts + 0.05
        self.model = np.log(smooth / smooth.sum(axis=2, keepdims=True)).tolist()
        self.seen: dict[str, tuple[str, ...]] = {}

    def _options(self, char: str, run: int) -> list[tuple[str, float]]:
        """What a run of one character may stand for, with its cost."""
        letters = [char] if char in _CODE else LOOK_ALIKES.get(char, "")
        cost = 0.0 if char in _CODE else _SUBSTITUTED
        return [(x, cost) for x in letters] + [(x * 2, cost + _DOUBLED) for x in letters if run > 1]

    def _decode(self, shown: str) -> str:
        """The likeliest word; states are the last two letters."""
        chars = re.sub(_MARKS, "", shown)
        best = {(0, 0): (0.0, "")}
        for run in re.finditer(r"(.)\1*", chars):
            options, after = self._options(run[1], len(run[0])), {}
            if not options:
                return shown
            for (a, b), (score, word) in best.items():
                for letters, cost in options:
                    x, y, s = a, b, score + cost
                    for letter in letters:
                        z = _CODE[letter]
                        s += self.model[x][y][z]
                        x, y = y, z
                    if (x, y) not in after or s > after[x, y][0]:
                        after[x, y] = (s, word + letters)
            best = after
        return max((s + self.model[a][b][0], word) for (a, b), (s, word) in best.items())[1]

    def chunks(self, text: str) -> set[str]:
        """The text's different stretches without white space, in lower case, with spaced words joined."""
        text = text.lower()
        if _SPACED_END.search(text):
            text = _SPACED.sub(lambda m: self._decode(m[0]), text)
        return set(text.split())

    def words(self, chunk: str) -> tuple[str, ...]:
        """The words of one stretch, in plain letters; a bracket before it may also stand for a letter, so both readings count."""
        if (words := self.seen.get(chunk)) is None:
            if len(self.seen) > _KEPT:
                self.seen.clear()
            words = tuple(_WORD.findall(_DISGUISED.sub(lambda m: self._decode(m[0]), chunk)))
            if chunk.startswith("("):
                words += self.words(chunk.lstrip("("))
            self.seen[chunk] = words
        return words

    def restore(self, text: str) -> set[str]:
        """All different words of a text, with disguised ones in plain letters."""
        return {w for chunk in self.chunks(text) for w in self.words(chunk)}


def _beginnings(word: str) -> list[str]:
    """A word's beginnings, which stand for its inflections."""
    return [f"{word[:n]}-" for n in (4, 5, 6) if len(word) > n]


def _repeated(beginnings: Iterator[str]) -> set[str]:
    """Evidence of its own: that several words of a text begin alike."""
    return {f"{x}{x}" for x, n in Counter(beginnings).items() if n > 1}


def fit_evidence(labelled: DataFrame, restorer: Restorer, most_texts: int = 20_000) -> tuple[dict[str, float], float]:
    """Weights of words that mark toxic texts, and the log-odds of a text without any.

    ``labelled`` has ``doc_id, text, toxic``. About ``most_texts`` of its rows
    are used, chosen by a hash of doc_id. Of texts with the same lowest hash
    among their lines, that is copies and near copies, one counts. A word
    counts if its toxic texts are more than chance explains, given how many
    words are tried; its weight is a careful estimate of its log-odds.
    """
    known = labelled.filter("toxic IS NOT NULL AND text IS NOT NULL")
    share = min(1.0, most_texts / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    copies = F.array_min(F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line)))
    chosen = chosen.withColumn("copies", copies).groupBy("copies").agg(F.min_by(F.struct("text", "toxic"), "doc_id").alias("d")).select("d.*")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = restorer.restore(text)
                begin = [x for w in words for x in _beginnings(w)]
                seen[int(toxic > 0)].update({"", *words, *begin} | _repeated(begin))
        rows = [(w, seen[1][w], seen[0][w]) for w in seen[1].keys() | seen[0].keys()]
        yield pd.DataFrame(rows, columns=["word", "bad", "good"])

    counts = chosen.mapInPandas(count, "word string, bad long, good long").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    counts = counts.persist()
    whole = counts.filter("word = ''").first()
    bad, good = (whole["bad"], whole["good"]) if whole else (0, 0)
    tried = max(1, counts.filter("bad + good >= 5").count())  # with fewer texts nothing can stand out
    base = (bad + 0.5) / (bad + good + 1)
    b, g = F.col("bad"), F.col("good")
    share = b / (b + g)
    surplus = b * F.log(share / base) + F.when(g > 0, g * F.log((1 - share) / (1 - base))).otherwise(0.0)
    weight = F.log((b + 0.5) / (bad + 1)) - F.log((g + 0.5) / (good + 1)) - 1.5 * F.sqrt(1 / (b + 0.5) + 1 / (g + 0.5))
    found = counts.filter((F.col("word") != "") & (b > 0) & (share >= max(base, 0.9))).filter(surplus > math.log(tried))
    weights = {r["word"]: r["w"] for r in found.select("word", weight.alias("w")).collect()}  # few: each needs several toxic texts of the sample
    counts.unpersist()
    return weights, math.log(base / (1 - base))


def score_toxicity(docs: DataFrame, labelled: DataFrame, least_score: float = 0.7, most_texts: int = 20_000) -> DataFrame:
    """Score every text between 0 and 1; from ``least_score`` on it is predicted toxic.

    The character model reads all of ``docs``; ``labelled`` (``doc_id, text,
    toxic``) is what scores are learned from. Returns ``doc_id, score,
    predicted``, a row for each row of ``docs``. NULL and empty texts, and all
    texts if nothing is labelled, score as a text without evidence.
    """
    restorer = Restorer(letter_counts(docs))
    weights, base = fit_evidence(labelled, restorer, most_texts)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, list[tuple[str, float, list[str]]]] = {}

        def evidence(chunk: str) -> list[tuple[str, float, list[str]]]:
            """The chunk's words that count, with their weights and the beginnings that count if repeated."""
            found = []
            for word in restorer.words(chunk):
                begin = _beginnings(word)
                weight, again = max(weights.get(e, 0.0) for e in (word, *begin)), [x for x in begin if x + x in weights]
                if weight or again:
                    found.append((word, weight, again))
            return found

        for batch in batches:
            scores = []
            for text in batch["text"]:
                hits = {}
                for chunk in restorer.chunks(text or ""):
                    if (found := known.get(chunk)) is None:
                        if len(known) > _KEPT:
                            known.clear()
                        found = known[chunk] = evidence(chunk) or ()
                        restorer.seen.clear()
                    for word, *counts in found:
                        hits[word] = counts
                total = base + sum(weight for weight, _ in hits.values())
                begin = [x for _, again in hits.values() for x in again]
                total += max((weights[x] for x in _repeated(begin)), default=0.0)
                scores.append(1 / (1 + math.exp(-min(total, 500.0))))
            found = pd.DataFrame({"doc_id": batch["doc_id"], "score": scores})
            yield found.assign(predicted=(found["score"] >= least_score).astype("int32"))

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double, predicted int")
