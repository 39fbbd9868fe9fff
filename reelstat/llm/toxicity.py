"""Toxic spans by a two-state linear-chain conditional random field.

Token labels come from labelled documents: a word of a toxic document is toxic
when the word is far more frequent in toxic documents. Forward-backward
marginals give the offending offsets and, calibrated, the document's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.common import draw_rows, materialise, text_of

WORD = re.compile(r"[^\W_]+")
LENGTH = 128  # words of one sequence; a text is cut into as many as it needs


def held_out(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def lexicon(labelled: DataFrame, size: int = 5000) -> pd.DataFrame:
    """The ``size`` words that tell toxic from other documents best: word, odds."""
    words = F.array_distinct(F.split(F.lower(text_of()), r"[^\p{L}\p{N}]+"))
    n_toxic, n = labelled.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    n_toxic, n = n_toxic or 0, n or 0
    seen = labelled.select("toxic", F.explode(words).alias("word")).where("word <> ''")
    seen = seen.groupBy("word").agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")).where("n >= 3")
    odds = F.log((F.col("t") + 0.1) / (n_toxic + 1) / ((F.col("n") - F.col("t") + 0.1) / (n - n_toxic + 1)))
    return seen.select("word", odds.alias("odds"), F.col("t")).orderBy(F.desc(F.abs("odds") * F.log1p("n")), "word").limit(size).toPandas()


def _sequences(texts: list[str], ids: dict[str, int]) -> tuple[np.ndarray, np.ndarray, list[list[tuple[int, int]]]]:
    """Word ids padded with -1, the text of each sequence, and the words' offsets."""
    rows, owner, offsets = [], [], []
    for i, text in enumerate(texts):
        found = [(ids.get(m.group().lower(), 0), m.span()) for m in WORD.finditer(text)]
        offsets.append([f[1] for f in found])
        for at in range(0, len(found), LENGTH):
            part = [f[0] for f in found[at : at + LENGTH]]
            rows.append(part + [-1] * (LENGTH - len(part)))
            owner.append(i)
    return np.array(rows, np.int32).reshape(-1, LENGTH), np.array(owner, np.int64), offsets


def marginals(words: np.ndarray, emit: np.ndarray, move: np.ndarray, weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """P(toxic) of each word, and the expected transitions summed over all sequences, by ``weight`` if given."""
    real = words >= 0
    score = np.exp(np.clip(np.stack([np.zeros_like(words, float), np.where(real, emit[words], 0.0)], -1), -30, 30))
    step = np.exp(move)
    ahead, back = np.empty_like(score), np.ones_like(score)
    ahead[:, 0] = score[:, 0] / score[:, 0].sum(-1, keepdims=True)
    for t in range(1, words.shape[1]):
        a = np.where(real[:, t, None], (ahead[:, t - 1] @ step) * score[:, t], ahead[:, t - 1])
        ahead[:, t] = a / a.sum(-1, keepdims=True)
    for t in range(words.shape[1] - 2, -1, -1):
        b = np.where(real[:, t + 1, None], (score[:, t + 1] * back[:, t + 1]) @ step.T, back[:, t + 1])
        back[:, t] = b / b.sum(-1, keepdims=True)
    both = ahead * back
    pairs = ahead[:, :-1, :, None] * step * (score * back)[:, 1:, None, :]
    counted = real[:, 1:] * (1.0 if weight is None else weight[:, None])
    moves = np.tensordot(counted, pairs / pairs.sum((-1, -2), keepdims=True), 2)
    return np.where(real, (both / both.sum(-1, keepdims=True))[..., 1], 0.0), moves


def train_tagger(words: np.ndarray, tags: np.ndarray, weight: np.ndarray, size: int, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights by gradient steps scaled per feature. Each sequence stands for ``weight`` ones."""
    emit, move = np.full(size, -2.0), np.zeros((2, 2))
    if not len(words):
        return emit, move
    real = words >= 0
    each = np.broadcast_to(weight[:, None], words.shape)
    counts = np.bincount(words[real], weights=each[real], minlength=size) + 1.0
    wanted = np.bincount(words[real], weights=(each * tags)[real], minlength=size)
    both = real[:, 1:] * each[:, 1:]
    seen = np.array([[(((tags[:, :-1] == i) & (tags[:, 1:] == j)) * both).sum() for j in (0, 1)] for i in (0, 1)], float)
    for _ in range(rounds):
        toxic, moves = marginals(words, emit, move, weight)
        emit += 4.0 * (wanted - np.bincount(words[real], weights=(each * toxic)[real], minlength=size) - 0.01 * emit) / counts
        move += (seen - moves) / (seen + moves + 1.0)
    return emit, move


def score_toxicity(
    docs: DataFrame, labels: DataFrame, labelled: int = 20_000, sample: int = 4000, sequences: int = 4000, threshold: float = 0.7
) -> DataFrame:
    """doc_id, held_out, score, predicted and spans (offsets of toxic words) of every row.

    Learns only from labelled rows that aren't held out: word statistics from
    the whole texts of at most ``labelled`` documents, half of them toxic, the
    calibration from at most ``sample`` of these, half of them toxic too, and
    the tagger from sequences anywhere in them: at most
    ``sequences`` with toxic words and as many others, each kind weighted to
    stand for all of its sequences in the sample.
    A text without words, or any text if no toxic label is known, scores by
    the calibration's constant alone.
    """
    known = labels.where(~held_out()).where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    chosen = [draw_rows(known.where(F.col("toxic") == toxic), "doc_id", labelled // 2) for toxic in (0, 1)]
    # At most ``labelled`` ids are sent to the texts, which stay where they are.
    known = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
    known = materialise(known, "toxicity-labels")
    table = lexicon(known)
    ids = {w: i + 1 for i, w in enumerate(table["word"])}
    marked = np.array([False, *((table["odds"] > 3) & (table["t"] >= 5))], bool)
    order = F.xxhash64("doc_id", F.lit(3))
    picked = [known.where(F.col("toxic") == toxic).select("doc_id").orderBy(order).limit(sample // 2) for toxic in (0, 1)]
    drawn = known.join(F.broadcast(picked[0].union(picked[1])), "doc_id", "left_semi").select("doc_id", "toxic", text_of().alias("text"))
    drawn = materialise(drawn, "toxicity-sample")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at : at + 500]
                words, owner, _ = _sequences(list(part["text"]), ids)
                toxic = part["toxic"].to_numpy()[owner] == 1
                telling = (marked[np.maximum(words, 0)] & (words >= 0)).any(1) & toxic
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy()[owner], "toxic": toxic, "telling": telling, "words": list(words)})

    parts = materialise(drawn.mapInPandas(cut, f"doc_id {id_type}, toxic boolean, telling boolean, words array<int>"), "toxicity-sequences")
    learnt = [r for telling in (True, False) for r in parts.where(F.col("telling") == telling).orderBy(F.xxhash64("doc_id", "words")).limit(sequences).select("toxic", "telling", "words").collect()]
    words = np.array([r["words"] for r in learnt], np.int32).reshape(-1, LENGTH)
    tags = (words >= 0) & marked[np.maximum(words, 0)] & np.array([r["toxic"] for r in learnt], bool)[:, None]
    telling = np.array([r["telling"] for r in learnt], bool)
    total = {r["telling"]: r["count"] for r in parts.groupBy("telling").count().collect()}
    weight = np.where(telling, total.get(True, 0) / max(telling.sum(), 1), total.get(False, 0) / max((~telling).sum(), 1))
    emit, move = train_tagger(words, tags, weight, len(ids) + 1)

    def summary(texts: list[str]) -> tuple[np.ndarray, list[list[list[int]]]]:
        words, owner, offsets = _sequences(texts, ids)
        top, total, spans = np.zeros(len(texts)), np.zeros(len(texts)), [[] for _ in texts]
        for at in range(0, len(words), 4096):
            toxic, _ = marginals(words[at : at + 4096], emit, move)
            np.maximum.at(top, owner[at : at + 4096], toxic.max(1))
            np.add.at(total, owner[at : at + 4096], toxic.sum(1))
            for row, col in zip(*np.nonzero(toxic >= 0.5)):
                i = owner[at + row]
                first = np.searchsorted(owner, i)
                spans[i].append(list(offsets[i][(at + row - first) * LENGTH + col]))
        return np.stack([np.ones(len(texts)), top, np.log1p(total)], 1), spans

    def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at : at + 500]
                yield pd.DataFrame({"label": part["toxic"].to_numpy(float), "inputs": list(summary(list(part["text"]))[0])})

    weights = np.array([-2.0, 0.0, 0.0])
    judged = drawn.mapInPandas(summed, "label double, inputs array<double>").collect()
    label = np.array([r["label"] for r in judged], float)
    if 0 < label.sum() < len(label):
        inputs = np.array([r["inputs"] for r in judged])
        for _ in range(100):  # bounded Newton steps of a logistic regression with a small ridge
            p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
            slope = inputs.T @ (label - p) - 0.1 * weights
            step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(3), slope)
            weights = weights + np.clip(step, -0.5, 0.5)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at : at + 500]
                inputs, spans = summary(list(part["text"]))
                score = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
                yield part[["doc_id", "held_out"]].assign(score=score, predicted=(score >= threshold).astype("int32"), spans=spans)

    rows = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), text_of().alias("text"))
    return rows.mapInPandas(run, f"doc_id {id_type}, held_out boolean, score double, predicted int, spans array<array<bigint>>")
