"""Language identification in two steps: the language family first, then the language within the family.

Both steps vote over one-versus-one linear support vector machines on the frequencies of letter pairs, counted in
the whole text.  The machines are trained on a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drytrace.llm.words import slices
from drytrace.session import sized_broadcast

#: Families of ISO 639-1 language codes; other codes share one family.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "pl", "cs", "uk", "bg", "sr", "hr", "sk", "sl"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
UNKNOWN = "und"

_CLASSES = 64
_LETTERS = np.zeros(256, np.int32)
_LETTERS[ord("a"):ord("z") + 1] = np.arange(1, 27)
_LETTERS[0x80:] = 27 + np.arange(128) % (_CLASSES - 27)


def _pair_codes(data: np.ndarray) -> np.ndarray:
    """A number for each pair of neighbouring bytes: letters by themselves, all other ASCII as one gap."""
    letters = _LETTERS[data]
    return letters[:-1] * _CLASSES + letters[1:]


def _lowered(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(column.fill_null(""))


def pair_frequencies(column: pa.Array) -> np.ndarray:
    """Share of each letter pair in each text."""
    shares = []
    for piece in slices(_lowered(column)):
        for begin, end in zip(piece.bounds[:-1], piece.bounds[1:]):
            counts = np.bincount(_pair_codes(piece.data[begin:end]), minlength=_CLASSES**2) if end > begin + 1 else np.zeros(_CLASSES**2)
            shares.append((counts / max(end - begin - 1, 1)).astype(np.float32))
    return np.array(shares, np.float32).reshape(-1, _CLASSES**2)


def linear_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> tuple[np.ndarray, float]:
    """Weights and offset of a support vector machine with squared hinge loss; ``y`` is -1 or 1, both weighing the same."""
    scale = 1 / (x.std(axis=0) + np.float32(1e-3))
    x = np.hstack([x * scale, np.ones((len(x), 1), np.float32)])
    y, weight = y.astype(np.float32), np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    step = 1 / (2 * float((weight * (x**2).sum(axis=1)).sum()) + penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = (ahead - step * (penalty * ahead - 2 * ((weight * slack * y) @ x))).astype(np.float32)
        w, ahead = new, new + np.float32(k / (k + 3)) * (new - w)
    return (w[:-1] * scale).astype(np.float32), float(w[-1])


@dataclass
class Ballot:
    """One-versus-one machines between some classes; with a single class there is nothing to decide."""

    classes: list[str]
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> Ballot:
        classes = sorted(set(labels.tolist()))
        machines = []
        for a, b in combinations(classes, 2):
            of_pair = (labels == a) | (labels == b)
            machines.append(linear_svm(x[of_pair], np.where(labels[of_pair] == b, 1.0, -1.0)))
        return cls(classes, np.array([w for w, _ in machines], np.float32).reshape(-1, _CLASSES**2), np.array([o for _, o in machines]))

    def decide(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Winning class and its confidence for each row of margins (one column per machine)."""
        votes = np.zeros((len(margins), len(self.classes)))
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            share = 1 / (1 + np.exp(-3 * np.clip(margins[:, k], -10, 10)))
            votes[:, a] += 1 - share
            votes[:, b] += share
        best = votes.argmax(axis=1)
        return best, votes[np.arange(len(votes)), best] / max(len(self.classes) - 1, 1) if len(self.classes) > 1 else np.ones(len(votes))


@dataclass
class LanguageModel:
    """The family ballot and a ballot of languages for each family."""

    families: Ballot
    members: dict[str, Ballot]

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence (0 to 1) of each text."""
        ballots = [self.families, *(self.members[f] for f in self.families.classes)]
        weights, offsets = np.vstack([b.weights for b in ballots]), np.concatenate([b.offsets for b in ballots])
        margins = np.zeros((len(column), len(weights)))
        for piece in slices(_lowered(column)):
            if len(piece.data) > 1:
                codes = _pair_codes(piece.data)
                begins, ends = piece.bounds[:-1], np.maximum(piece.bounds[1:] - 1, piece.bounds[:-1])
                for k, w in enumerate(weights):
                    total = np.concatenate(([0.0], np.cumsum(w[codes], dtype=np.float64)))
                    margins[piece.first:piece.first + piece.rows, k] = (total[ends] - total[begins]) / np.maximum(ends - begins, 1)
        margins += offsets
        family, score = self.families.decide(margins[:, :len(self.families.weights)])
        languages, at = np.full(len(column), UNKNOWN, object), len(self.families.weights)
        for f, name in enumerate(self.families.classes):
            ballot, rows = self.members[name], family == f
            best, own = ballot.decide(margins[rows, at:at + len(ballot.weights)])
            languages[rows] = np.array(ballot.classes, object)[best]
            score[rows] *= own
            at += len(ballot.weights)
        return languages, score


def train_language_model(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang",
                         max_rows: int = 3000) -> LanguageModel | None:
    """Train on at most ``max_rows`` documents with a text and a label; None without any.

    They are drawn by a hash of the id, in turn from each label, so that rare languages are learned too.
    """
    usable = labelled.where(F.col(text_column).isNotNull() & F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    narrow = usable.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
    # A first draw by the hash alone leaves about twice the rows needed of each label, so no label's rows meet in one task.
    place = F.shiftrightunsigned(F.xxhash64("id"), 1) / float(1 << 63)
    drawn = narrow.join(sized_broadcast(narrow.groupBy("label").count()), "label").where(place <= 2 * max_rows / F.col("count"))
    turn = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id"), "id"))
    chosen = drawn.withColumn("turn", turn).orderBy("turn", F.xxhash64("id"), "id").limit(max_rows).select("id")

    def measure(batches):
        for batch in batches:
            shares = [x.tobytes() for x in pair_frequencies(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(shares, pa.binary())], ["label", "shares"])

    sample = (usable.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).cast("string").alias("label"))
              .join(F.broadcast(chosen.distinct()), "id").select("label", "text").mapInArrow(measure, "label string, shares binary").toPandas())
    if not len(sample):
        return None
    x = np.frombuffer(b"".join(sample["shares"]), np.float32).reshape(len(sample), -1)
    languages = sample["label"].to_numpy(str)
    families = np.array([FAMILY_OF.get(code, "other") for code in languages])
    return LanguageModel(Ballot.fit(x, families), {f: Ballot.fit(x[families == f], languages[families == f]) for f in set(families.tolist())})


def predict_language(documents: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Language of every whole text: the id, ``lang_pred`` and ``score`` (0 to 1).

    Null texts and texts without a letter are ``und`` with score 0, and so is everything without a model.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            texts = batch.column("text")
            if shared.value is None:
                languages, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            else:
                languages, scores = shared.value.predict(texts)
                plain = pc.match_substring_regex(texts.fill_null(""), "[A-Za-z]").to_numpy(zero_copy_only=False)
                for row in np.flatnonzero(~plain):
                    if not any(map(str.isalpha, texts[int(row)].as_py() or "")):
                        languages[row], scores[row] = UNKNOWN, 0.0
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(languages, pa.string()), pa.array(scores)],
                                             [id_column, "lang_pred", "score"])

    return (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(predict, f"`{id_column}` long, lang_pred string, score double"))


def in_fold(id_column: str, fold: int = 1, folds: int = 3):
    """Whether a row belongs to a fold, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))


def identify_held_out(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang") -> DataFrame:
    """Learn from two thirds of the labelled documents and predict all: ``predict_language`` and ``held_out``."""
    model = train_language_model(documents.where(~in_fold(id_column)), id_column, text_column, label_column)
    return (predict_language(documents, model, id_column, text_column)
            .select(id_column, in_fold(id_column).alias("held_out"), "lang_pred", "score"))
