"""Toxic documents, found by a chain of linear classifiers.

Each toxicity category has its own logistic model over the words of a document
and their beginnings.  The labels only say toxic or not, so the categories
before the last are kinds of abuse found in the toxic rows: words that share
documents form a kind.  Each model also sees the probabilities of the
categories before it.  In training, those
probabilities come from models that did not see the row, so later models learn
from inputs like those they will get.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.llm.texts import BY_MARKS, documents, saved, word_blocks

CATEGORIES = ["kind_1", "kind_2", "toxic"]
SAMPLE_ROWS = 20_000
FOLDS = 3
SIGNIFICANT = 20.0  # the least chi-square; chance reaches it in about one feature in 100,000
THRESHOLD = 0.5


def word_features(word: bytes) -> list[str]:
    """The word and its beginnings of 3 to 6 characters, which inflected forms share."""
    text = word.decode("utf-8", "replace")
    return [text, *(text[:k] + "-" for k in range(3, min(len(text), 7)))]


class FeatureSpotter(dict):
    """For each word, the numbers of the wanted features that it has."""

    def __init__(self, features: list[str], room: int = 1_000_000):
        super().__init__()
        self.number, self.room = {f: k for k, f in enumerate(features)}, room

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= self.room:
            self.clear()
        found = self[word] = tuple(self.number[f] for f in word_features(word) if f in self.number)
        return found

    def row(self, text: bytes | None) -> list[int]:
        hits = {hit for block in word_blocks(text, BY_MARKS) for hit in map(self.__getitem__, set(block))}
        return sorted({number for hit in hits for number in hit})


class Marks:
    """Rows of 0/1 features, kept as the features that each row has."""

    def __init__(self, found: list[list[int]], width: int):
        self.size, self.width = len(found), width
        self.row = np.repeat(np.arange(len(found)), [len(f) for f in found])
        self.feature = np.array([k for f in found for k in f], np.int64)

    def columns(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of each row's features."""
        return np.bincount(self.row, weights[self.feature], self.size)

    def rows(self, values: np.ndarray) -> np.ndarray:
        """The sum of the values of the rows that have each feature."""
        return np.bincount(self.feature, values[self.row], self.width)

    def only(self, chosen: np.ndarray) -> Marks:
        """The chosen rows."""
        part, place = Marks([], self.width), np.cumsum(chosen) - 1
        own = chosen[self.row]
        part.size, part.row, part.feature = int(chosen.sum()), place[self.row[own]], self.feature[own]
        return part


@dataclass
class Chain:
    """Weights per category: features, bias, then the earlier categories."""

    categories: list[str]
    features: list[str]
    weights: list[np.ndarray]

    def probabilities(self, marks: Marks) -> np.ndarray:
        """One column per category."""
        others = np.ones((marks.size, 1))
        for weights in self.weights:
            others = np.hstack([others, sigmoid(margins(marks, others, weights))[:, None]])
        return others[:, 1:]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def margins(marks: Marks, others: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return marks.columns(weights[:marks.width]) + others @ weights[marks.width:]


def fit_logistic(marks: Marks, others: np.ndarray, labels: np.ndarray, ridge: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Weights of the features and of the columns `others`, whose first is the bias, which is hardly penalised.

    Newton steps, halved while they make the penalised likelihood worse.  Conjugate gradients find each step
    roughly: the next one starts from a new slope, so exact steps would cost many times more and gain nothing.
    """
    penalty = np.full(marks.width + others.shape[1], ridge)
    penalty[marks.width] = 1e-3

    def loss(w: np.ndarray) -> float:
        margin = margins(marks, others, w)
        return float(np.logaddexp(0, margin).sum() - labels @ margin + penalty @ w**2 / 2)

    def back(values: np.ndarray) -> np.ndarray:
        return np.concatenate([marks.rows(values), others.T @ values])

    weights = np.zeros(len(penalty))
    now = loss(weights)
    for _ in range(rounds):
        p = sigmoid(margins(marks, others, weights))
        spread = p * (1 - p)
        scale = np.concatenate([marks.rows(spread), others.T**2 @ spread]) + penalty
        step, left = np.zeros(len(weights)), back(labels - p) - penalty * weights
        turned = way = left / scale
        enough = 0.01 * (left @ turned)
        for _ in range(100):
            if left @ turned <= enough:
                break
            bent = back(spread * margins(marks, others, way)) + penalty * way
            length = (left @ turned) / (way @ bent)
            before = left @ turned
            step, left = step + length * way, left - length * bent
            turned = left / scale
            way = turned + (left @ turned) / before * way
        while (then := loss(weights + step)) > now and np.abs(step).max() > 1e-6:
            step = step / 2
        gain = now - then
        if gain > 0:
            weights, now = weights + step, then
        if gain < 1e-4 * now:
            break
    return weights


def fit_chain(marks: Marks, labels: np.ndarray, folds: np.ndarray) -> list[np.ndarray]:
    """Weights of each category's model; `folds` numbers the fold of each row."""
    others, weights = np.ones((marks.size, 1)), []
    for target in labels.T:
        weights.append(fit_logistic(marks, others, target))
        unseen = np.zeros(marks.size)
        for fold in np.unique(folds):
            apart = folds == fold
            model = fit_logistic(marks.only(~apart), others[~apart], target[~apart])
            unseen[apart] = sigmoid(margins(marks.only(apart), others[apart], model))
        others = np.hstack([others, unseen[:, None]])
    return weights


def labelled_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, text, toxic) of at most `sample_rows` labelled documents, chosen by a hash of their id.

    Rows without a label or document are left out; a document labelled both ways is toxic.
    """
    chosen = (labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")


def abuse_kinds(marks: Marks, toxic: np.ndarray, kinds: int) -> np.ndarray:
    """One 0/1 column per kind of abuse: the toxic rows that have one of its features.

    Features more frequent in toxic rows are grouped by the toxic rows they
    share.  Each kind starts from the feature with the most toxic rows that no
    kind has yet; the others join the kind that they share most with, for its size.
    """
    abusive = toxic == 1
    found = np.zeros((marks.size, kinds))
    if not abusive.any() or abusive.all():
        return found
    telling = marks.rows(abusive / abusive.sum()) > marks.rows(~abusive / (~abusive).sum())
    own = marks.only(abusive)
    has = np.zeros((own.size, int(telling.sum())), np.float32)
    wanted = telling[own.feature]
    has[own.row[wanted], (np.cumsum(telling) - 1)[own.feature[wanted]]] = 1
    found[abusive] = _grouped(has, kinds)
    return found


def _grouped(has: np.ndarray, kinds: int) -> np.ndarray:
    found, left = np.zeros((len(has), kinds)), list(range(has.shape[1]))
    for kind in range(kinds):
        new = has[:, left][~found.any(1)].sum(0)
        if len(new) and new.max() > 0:
            found[:, kind] = has[:, left.pop(int(new.argmax()))]
    for feature in sorted(left, key=lambda k: (-has[:, k].sum(), k)):
        sizes = found.sum(0)
        shares = has[:, feature] @ found / np.maximum(sizes, 1)
        kind = min(range(kinds), key=lambda k: (sizes[k] == 0, -shares[k], sizes[k]))
        found[:, kind] = np.maximum(found[:, kind], has[:, feature])
    return found


def distinct_forms(forms: str) -> Column:
    """The features to keep of some that stand in the same documents: one for each word.

    A word's own full beginning stands for it, as inflected forms have it too.
    Shorter beginnings of a kept word add nothing.
    """
    def kept(form: Column) -> Column:
        stem = F.rtrim(form, F.lit("-"))
        longer = F.exists(forms, lambda other: (F.length(other) > F.length(form)) & other.startswith(stem))
        return F.when(form.endswith("-"), F.array_contains(forms, stem) | ~longer).otherwise(
            ~F.array_contains(forms, F.concat(form, F.lit("-"))))

    return F.filter(forms, kept)


def choose_features(labelled: DataFrame) -> list[str]:
    """Every feature that tells toxic documents from the rest, by the chi-square of its document counts."""
    columns = ["n", "toxic", "places"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            marks = np.array([np.ones(batch.num_rows), *(batch[c].to_numpy(zero_copy_only=False) for c in columns[1:])], np.int64).T
            for text, mark in zip(batch["data"].to_pylist(), marks):
                words = {w for block in word_blocks(text, BY_MARKS) for w in set(block)}
                for feature in {f for w in words for f in word_features(w)}:
                    counts[feature] = counts.get(feature, 0) + mark
        table = np.array(list(counts.values()), np.int64).reshape(-1, len(columns))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), *map(pa.array, table.T)], ["feature", *columns])

    # Features with the same sum of these row hashes stand in the same documents.
    place = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit((1 << 40) - 1))
    plain = labelled.select("toxic", place.alias("places"), F.col("text").cast("binary").alias("data"))
    found = plain.mapInArrow(count, "feature string, " + ", ".join(f"{c} long" for c in columns))
    total = labelled.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    size, positive = total["n"], total["toxic"] or 0
    apart = F.col("toxic") * F.lit(float(size)) - F.col("n") * F.lit(float(positive))
    spread = F.col("n") * (size - F.col("n")) * F.lit(float(positive) * (size - positive))
    chi_square = F.coalesce(F.try_divide(apart * apart * size, spread), F.lit(0.0))

    sums = found.groupBy("feature").agg(*[F.sum(c).alias(c) for c in columns]).filter("n >= 3")
    strong = sums.withColumn("strength", chi_square).filter(F.col("strength") >= SIGNIFICANT)
    alike = strong.groupBy("strength", *columns, F.substring("feature", 1, 3)).agg(F.collect_list("feature").alias("forms"))
    forms = alike.select("strength", *columns, F.explode(distinct_forms("forms")).alias("feature"))
    return [r.feature for r in forms.orderBy(F.desc("strength"), "feature").select("feature").collect()]


def train_chain(labelled: DataFrame, categories: list[str] = CATEGORIES, folds: int = FOLDS) -> Chain:
    """A chain for labelled rows (doc_id, text, toxic), which must be few enough for the driver.

    Without rows, every probability is near zero.
    """
    labelled = saved(labelled)
    chosen = choose_features(labelled)

    def spot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spotter = FeatureSpotter(chosen)
        for batch in batches:
            rows = pa.array([spotter.row(t) for t in batch["data"].to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], rows], [*batch.schema.names[:-1], "found"])

    plain = labelled.select("doc_id", "toxic", F.col("text").cast("binary").alias("data"))
    table = plain.mapInArrow(spot, "doc_id long, toxic int, found array<int>").orderBy("doc_id").toArrow()
    marks = Marks(table["found"].to_pylist(), len(chosen))
    if not marks.size:
        return Chain(categories, chosen, [np.array([*[0.0] * len(chosen), -30.0, *[0.0] * k]) for k in range(len(categories))])
    toxic = table["toxic"].to_numpy().astype(float)
    labels = np.column_stack([abuse_kinds(marks, toxic, len(categories) - 1), toxic])
    return Chain(categories, chosen, fit_chain(marks, labels, np.arange(marks.size) % folds))


def _scored(docs: DataFrame, chain: Chain) -> DataFrame:
    """(document, p_<category>...): each document as one value, so that no column can clash."""
    names = [f"p_{c}" for c in chain.categories]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spotter = FeatureSpotter(chain.features)
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                part = batch.slice(start, 2_000)
                marks = Marks([spotter.row(text) for text in part["data"].to_pylist()], len(chain.features))
                yield pa.RecordBatch.from_arrays([part["document"], *map(pa.array, chain.probabilities(marks).T)], ["document", *names])

    rows = docs.select(F.struct("*").alias("document"), F.col("text").cast("binary").alias("data"))
    kinds = T.StructType([rows.schema["document"], *(T.StructField(name, T.DoubleType()) for name in names)])
    return rows.mapInArrow(score, kinds)


def score_documents(docs: DataFrame, chain: Chain) -> DataFrame:
    """The documents with a column p_<category> for each category, in place of any of that name.

    A null text counts as empty.
    """
    names = [f"p_{c}" for c in chain.categories]
    return _scored(docs.drop(*names), chain).select("document.*", *names)


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> Chain:
    """A chain over the kinds of abuse in the labelled documents, then toxicity as such."""
    return train_chain(labelled_documents(docs, labels))


def drop_toxic(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose probability of the last category is under the threshold."""
    return _scored(docs, chain).filter(F.col(f"p_{chain.categories[-1]}") < threshold).select("document.*")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with its probability of each category and the verdict."""
    docs = documents(spark, folder)
    chain = toxicity_chain(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    found = score_documents(docs.select("doc_id", "text"), chain).drop("text")
    return found.withColumn("is_toxic", F.col("p_toxic") >= THRESHOLD)
