"""Scoring texts with a log-bilinear neural language model.

The model predicts a word from the two before it.  Every word seen ``LEAST_COUNT``
times has a vector as context and one as target, so the vocabulary grows with the
texts; two diagonal matrices weigh the context vectors by position, and a word's
score is the product of their sum with its target vector plus a bias.  Rarer words
share one entry of the vocabulary, in which a word's probability follows its count.

Words of similar frequency form a class.  A word's probability is that of its class
times its own within the class, both by such scores, so normalising exactly takes
the scores of all classes and of one class's words, not of the whole vocabulary.

Training is noise-contrastive: the model learns to tell the class that follows from
classes drawn by frequency, and the word from others of its class, so no training
step sums over either.  Every task trains on its own documents from the same start.
The results are averaged, a word's vectors by how often each task has the word.

Tasks hold about 150 bytes for each word of the vocabulary.  Counts of rarer words
are joined to the documents that have them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from hirelake.llm.common import read, text_of, written
from hirelake.llm.jaccard_join import coded_words

#: Occurrences from which a word has vectors of its own.
LEAST_COUNT = 5
DIMENSIONS = 16
#: Classes drawn for each step, and words of its class drawn for each token.
NOISE, NOISE_WORDS = 32, 2
STEP = 4096
RATE = 0.03
#: Characters of text handled together, and hashed together.
SLICE_CHARS, HASHED_CHARS = 1 << 23, 1 << 15
#: Rows of a table that travel together when results are averaged.
RUN = 256
#: Scores of a class's words held together.
CELLS = 1 << 18
#: The token after a text's last word.  Words are not empty, so no word has this code.
END = np.uint64(1)

FOLDS, HELD_OUT = 7, 2


def held_out(id_col: str):
    """A fixed seventh of the rows, by id, from which nothing is learned."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % FOLDS == HELD_OUT


def text_tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token codes of all texts in one array, and the number of tokens of each text.

    The texts are hashed as one, apart by line ends, since most are short."""
    raw = [text.encode("utf-8", "surrogatepass") for text in texts]
    codes, start = coded_words(b"\n".join(raw))
    before_end = np.searchsorted(start, np.cumsum([len(text) + 1 for text in raw]))
    return np.insert(codes, before_end, END), np.diff(before_end, prepend=0) + 1


def _slices(column):
    """``text_tokens`` of runs of texts."""
    tokens, held, texts, chars = [], 0, [], 0
    joined = lambda: tuple(map(np.concatenate, zip(*tokens)))
    for text in column:
        texts.append(text.as_py() or "")
        chars += len(texts[-1])
        if chars >= HASHED_CHARS:
            tokens.append(text_tokens(texts))
            held, texts, chars = held + chars, [], 0
        if held >= SLICE_CHARS:
            yield joined()
            tokens, held = [], 0
    if texts:
        tokens.append(text_tokens(texts))
    if tokens:
        yield joined()


def token_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(code, n) of every distinct token."""

    def run(batches):
        for batch in batches:
            for codes, _ in _slices(batch.column(0)):
                own, n = np.unique(codes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(n)], names=["code", "n"])

    return docs.select(text_col).mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.clip(x, -30, 30)
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _log_sum(guess: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """log(sum(exp(scores))) of each guess against all rows of a table.

    Scores are nearly always small enough for exp as they are; sums that overflow or
    vanish are done again relative to the largest score."""
    scores = guess @ rows.T
    with np.errstate(over="ignore", divide="ignore"):
        total = np.log(np.exp(scores, out=scores) @ np.ones(len(rows), np.float32))
    odd = np.flatnonzero(~np.isfinite(total))
    if len(odd):
        scores = guess[odd] @ rows.T
        most = scores.max(1)
        total[odd] = most + np.log(np.exp(scores - most[:, None]).sum(1))
    return total


class LogBilinear:
    """The model's parameters, and the counts its vocabulary comes from.

    Entries are numbered by falling frequency, so a class is a run of entries.  A
    word opens a new class when the square roots of the shares before it pass a
    whole number: no other cut into classes needs fewer scores for a token."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, tokens: int, distinct: int):
        order = np.argsort(codes)
        self.codes, self.counts, self.tokens, self.distinct = codes[order], counts[order], tokens, distinct
        # One more than each count, and one for a word never seen.
        self.rest = float(tokens - counts.sum() + distinct - len(codes) + 1)
        share = np.r_[self.rest, self.counts + 1.0]
        order = np.argsort(-share, kind="stable")
        entry = np.empty(len(order), np.int32)
        entry[order] = np.arange(len(order))
        self.other, self.entry = entry[0], entry[1:]
        share = share[order] / share.sum()
        root = np.sqrt(share)
        self.group = np.floor(np.cumsum(root) - root + 1e-9).astype(np.int32)
        self.first = np.r_[np.flatnonzero(np.r_[True, self.group[1:] != self.group[:-1]]), len(share)]
        self.group = np.repeat(np.arange(len(self.first) - 1, dtype=np.int32), np.diff(self.first))
        self.share = np.add.reduceat(share, self.first[:-1])
        self.within = (share / self.share[self.group]).astype(np.float32)
        self.tables: dict[str, np.ndarray] = {}
        self.moved: dict[str, np.ndarray] = {}
        self.slots: dict[str, np.ndarray] = {}

    def first_tables(self) -> dict[str, np.ndarray]:
        """Tables as they are before training; the last column of targets is the bias."""
        draw = np.random.default_rng(0)

        def table(bias):
            rows = draw.standard_normal((len(bias), DIMENSIONS + 1), np.float32) * np.float32(0.1)
            rows[:, -1] = bias
            return rows

        position = np.ones((2, DIMENSIONS + 1), np.float32)
        position[:, -1] = 0
        return {"context": table(np.zeros(len(self.within))), "word": table(np.log(self.within)),
                "class": table(np.log(self.share)), "position": position}

    def start(self) -> None:
        self.tables = self.first_tables()
        self.moved = {name: np.full(len(rows), 1e-6, np.float32) for name, rows in self.tables.items()}
        self.slots = {name: np.zeros(len(rows), np.int64) for name, rows in self.tables.items()}

    def entries(self, codes: np.ndarray) -> np.ndarray:
        if not len(self.codes):
            return np.full(len(codes), self.other)
        codes, which = np.unique(codes, return_inverse=True)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.entry[at], self.other).take(which)

    def windows(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """(two before, one before, word) as entries for each token; texts start after two ends."""
        word, end = self.entries(codes), self.entries(np.array([END]))
        before = np.concatenate([end, word[:-1]])
        first = np.r_[0, np.cumsum(sizes)[:-1]]
        before[first] = end
        further = np.concatenate([end, before[:-1]])
        further[first] = end
        return np.stack([further, before, word])

    def _guess(self, *context: np.ndarray) -> np.ndarray:
        """What the context vectors, further one first, ask of a target; the last column meets the bias."""
        guess = np.einsum("ij,j->ij", context[0], self.tables["position"][0])
        guess += context[1] * self.tables["position"][1]
        guess[:, -1] = 1
        return guess

    def train(self, windows: np.ndarray, draw: np.random.Generator) -> None:
        """One pass of noise-contrastive steps over the windows in random order."""
        windows = windows[:, draw.permutation(windows.shape[1])]
        chance = np.log(NOISE * self.share).astype(np.float32)
        cumulated, members = np.cumsum(self.share), np.diff(self.first)
        chance_within = np.log(NOISE_WORDS / members).astype(np.float32)
        context, words, classes, position = (self.tables[name] for name in ("context", "word", "class", "position"))
        for at in range(0, windows.shape[1], STEP):
            far, near, word = windows[:, at:at + STEP]
            sides, own = [context.take(side, axis=0) for side in (far, near)], self.group[word]
            guess = self._guess(*sides)

            noise = np.minimum(np.searchsorted(cumulated, draw.random(NOISE)), len(classes) - 1)
            q, p = classes.take(own, axis=0), classes[noise]
            true = _sigmoid(chance[own] - np.einsum("ij,ij->i", guess, q))
            false = -_sigmoid(guess @ p.T - chance[noise])
            pull = np.einsum("i,ij->ij", true, q) + false @ p
            self._step("class", np.concatenate([own, noise]), np.concatenate([np.einsum("i,ij->ij", true, guess), false.T @ guess]))

            # The word itself first, then words drawn evenly from its class.
            drawn = self.first[own] + (draw.random((NOISE_WORDS, len(own)), np.float32) * members[own]).astype(np.int64)
            tried = np.concatenate([word[None], np.minimum(drawn, self.first[own + 1] - 1)])
            q = words.take(tried, axis=0)
            above = np.einsum("kij,ij->ki", q, guess) - chance_within[own]
            error = -_sigmoid(above)
            error[0] += 1
            pull += np.einsum("ki,kij->ij", error, q)
            self._step("word", tried.ravel(), np.einsum("ki,ij->kij", error, guess).reshape(-1, DIMENSIONS + 1))

            pull[:, -1] = 0
            moves = np.stack([np.einsum("ij,ij->j", pull, side) for side in sides])
            self._step("context", np.concatenate([far, near]), np.einsum("kj,ij->kij", position, pull).reshape(-1, DIMENSIONS + 1))
            self._step("position", np.arange(2), moves)

    def _step(self, name: str, rows: np.ndarray, change: np.ndarray) -> None:
        """Move rows of a table by the sum of their changes, each row by less the more it has moved."""
        place, slot = np.arange(len(rows)), self.slots[name]
        slot[rows] = place  # rows named more than once add up where the last of them stands
        at, width = slot[rows], change.shape[1]
        once = at == place
        again = np.flatnonzero(~once)
        np.add.at(change.reshape(-1), (at[again, None] * width + np.arange(width)).ravel(), change.take(again, axis=0).ravel())
        once = np.flatnonzero(once)
        rows, change = rows[once], change.take(once, axis=0)
        moved = self.moved[name][rows] + np.einsum("ij,ij->i", change, change) / np.float32(width)
        self.moved[name][rows] = moved
        change *= (np.float32(RATE) / np.sqrt(moved))[:, None]
        self.tables[name][rows] = self.tables[name].take(rows, axis=0) + change

    def log10(self, windows: np.ndarray) -> np.ndarray:
        """Normalised log10 probability of each window's entry after its context.

        Sums over all classes are the same for windows of equal context and taken once."""
        far, near, word = windows
        words, classes = self.tables["word"], self.tables["class"]
        context, which = np.unique(far * np.int64(len(words)) + near, return_inverse=True)
        guess_of = lambda *sides: self._guess(*(self.tables["context"].take(side, axis=0) for side in sides))
        sums = np.empty(len(context), np.float32)
        step = max(1, CELLS // len(classes))
        for at in range(0, len(context), step):
            sums[at:at + step] = _log_sum(guess_of(*np.divmod(context[at:at + step], len(words))), classes)
        sums = sums.take(which)
        del context, which
        own = self.group[word]
        order = np.argsort(own, kind="stable")
        ends = np.searchsorted(own[order], np.arange(len(classes) + 1))
        score = np.empty(len(word), np.float32)
        for group in np.flatnonzero(np.diff(ends)):
            a, b = self.first[group], self.first[group + 1]
            step = max(1, CELLS // max(b - a, 2 * classes.shape[1]))
            for at in range(ends[group], ends[group + 1], step):
                rows = order[at:min(at + step, ends[group + 1])]
                guess = guess_of(far[rows], near[rows])
                total = guess @ classes[group] - sums[rows]
                if b - a > 1:
                    total += np.einsum("ij,ij->i", guess, words.take(word[rows], axis=0)) - _log_sum(guess, words[a:b])
                score[rows] = total
        return score.astype(np.float64) / np.log(10)


def train_model(docs: DataFrame, counts: DataFrame, text_col: str = "text") -> LogBilinear:
    """A model of ``docs``, whose token counts are ``counts``."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    own = counts.filter(F.col("n") >= LEAST_COUNT).toArrow()
    model = LogBilinear(own["code"].to_numpy().view(np.uint64), own["n"].to_numpy(), tokens, distinct)
    width = DIMENSIONS + 1

    def run(batches):
        draw, has = np.random.default_rng(1), np.zeros(len(model.within), np.int64)
        model.start()
        for batch in batches:
            for codes, sizes in _slices(batch.column(0)):
                windows = model.windows(codes, sizes)
                model.train(windows, draw)
                has += np.bincount(windows[2], minlength=len(has))
        model.moved, model.slots = {}, {}
        for name, before in model.first_tables().items() if has.any() else ():
            change = (model.tables[name] - before).astype(np.float16)
            weight = has if name in ("context", "word") else np.full(len(change), has.sum())
            runs = [(at // RUN, weight[at:at + RUN], change[at:at + RUN]) for at in range(0, len(change), RUN)]
            runs = [(number, n.tobytes(), moved[n > 0].tobytes()) for number, n, moved in runs if n.any()]
            for at in range(0, len(runs), 1024):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(runs[at:at + 1024])), *map(pa.array, zip(*runs[at:at + 1024]))],
                    names=["name", "run", "weight", "change"])

    def average(batches):
        sums: dict[tuple[str, int], list[np.ndarray]] = {}
        for batch in batches:
            for name, number, weight, change in zip(*(column.to_pylist() for column in batch.columns)):
                n = np.frombuffer(weight, np.int64)
                weights, total = sums.setdefault((name, number), [np.zeros(len(n)), np.zeros((len(n), width))])
                weights += n
                total[n > 0] += np.frombuffer(change, np.float16).reshape(-1, width) * n[n > 0, None].astype(np.float64)
        for (name, number), (weights, total) in sums.items():
            mean = (total / np.maximum(weights, 1)[:, None]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([number]), pa.array([mean.tobytes()])],
                                             names=["name", "run", "change"])

    changes = (docs.select(text_col).mapInArrow(run, "name string, run long, weight binary, change binary")
               .repartition("name", "run").mapInArrow(average, "name string, run long, change binary").toArrow())
    model.tables = model.first_tables()
    for name, number, change in zip(*(column.to_pylist() for column in changes.columns)):
        model.tables[name][number * RUN:(number + 1) * RUN] += np.frombuffer(change, np.float32).reshape(-1, width)
    return model


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on all rows outside the held-out fold and score every row.

    Returns ``id_col``, held_out, n_tokens (words and the end), n_known (tokens seen
    in training), train_tokens, base_score (log10 probability by smoothed counts) and
    score (by the model).  Null and empty texts consist of their end alone.
    """
    rows = docs.select(F.col(id_col).alias("id"), held_out(id_col).alias("held_out"), text_of(text_col).alias("text"))
    training = rows.filter(~F.col("held_out"))
    counts = written(token_counts(training), "token-counts")
    model = train_model(training, counts)
    schema = (rows.select("id", "held_out").schema.add("n_tokens", "long").add("n_own", "long")
              .add("counted", "double").add("model", "double")
              .add("rare", ArrayType(LongType())))

    def run(batches):
        counted = np.zeros(len(model.within))
        counted[model.entry] = np.log10(model.counts + 1.0)
        for batch in batches:
            at = 0
            for codes, sizes in _slices(batch.column(2)):
                windows = model.windows(codes, sizes)
                first = np.r_[0, np.cumsum(sizes)[:-1]]
                add = lambda values: np.add.reduceat(values, first)
                known = windows[2] != model.other
                weight = np.where(known, counted[windows[2]], 0.0)
                offsets = np.r_[0, np.cumsum(add((~known).astype(np.int64)))].astype(np.int32)
                part = [batch.column(i).slice(at, len(sizes)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [*part, pa.array(sizes, pa.int64()), pa.array(add(known.astype(np.int64))), pa.array(add(weight)),
                     pa.array(add(model.log10(windows))),
                     pa.ListArray.from_arrays(offsets, pa.array(codes[~known].view(np.int64)))], names=schema.names)
                at += len(sizes)

    scored = written(rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = (scored.select("row", F.explode("rare").alias("code")).join(counts, "code")
            .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_counted")))
    extra = F.coalesce("rare_counted", F.lit(0.0))
    whole = F.log10(F.lit(float(model.tokens + model.distinct + 1)))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_own") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(int(model.tokens)).cast("long").alias("train_tokens"),
        (F.col("counted") + extra - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("model") + extra - (F.col("n_tokens") - F.col("n_own")) * F.log10(F.lit(model.rest))).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model and count scores of all stored documents."""
    return score_texts(read(spark, folder, "documents"))
