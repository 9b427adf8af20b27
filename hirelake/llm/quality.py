"""Quality rules on repetition: how much of a text lies inside what it repeats.

Words are hashed once; the hashes of all runs of n words follow from those of
n - 1 words by one multiplication and one addition in numpy.  For each length,
runs whose hash occurs before mark their words, and the share of the text's
characters in marked words is the coverage.  Lines are measured the same way.
The first occurrence of a run or line is not repetition, so a sentence quoted
once more in a long text costs little.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hirelake.llm.common import read

#: Largest allowed share of characters in repeated runs of so many words.
RUN_LIMITS = {5: 0.30, 7: 0.27, 10: 0.24}
#: Largest allowed share of characters in lines that repeat an earlier line.
LINE_LIMIT = 0.30
MIN_WORDS = 50
#: Largest allowed share of words, in percent, within three-word runs that occur more than once.
REPEAT_PERCENT = 50

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _marked(hit: np.ndarray, n: int) -> np.ndarray:
    """The words inside the runs of ``n`` words whose starts are hit."""
    edge = np.zeros(len(hit) + n, np.int32)
    edge[:len(hit)] += hit
    edge[n:] -= hit
    return np.cumsum(edge[:-1]) > 0


def _repeats(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which runs occur more than once, and which of those had come before."""
    order = np.argsort(runs, kind="stable")
    same = np.diff(runs[order]) == 0
    later, often = np.zeros(len(runs), bool), np.zeros(len(runs), bool)
    later[order[1:][same]] = True
    often[order[1:][same]] = True
    often[order[:-1][same]] = True
    return often, later


def measure(text: str | None, run_lengths: tuple[int, ...] = tuple(RUN_LIMITS)) -> dict[str, float]:
    """Counts of one text, its coverage by repeated runs (``run_<n>``) and by repeated lines (``lines``)."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    raw = np.frombuffer(data, np.uint8)
    begins = (raw & 0xC0) != 0x80
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    out = {"n_words": len(words), "word_chars": int(np.count_nonzero(begins & ~blank)),
           "n_symbols": int(np.count_nonzero(_SYMBOLS[raw])), "n_dup_lines": 0, "n_repeat_words": 0,
           "lines": 0.0, **{f"run_{n}": 0.0 for n in run_lengths}}
    if not words:
        return out
    seen, repeated = set(), 0
    for line in data.split(b"\n"):
        if line in seen:
            out["n_dup_lines"] += 1
            repeated += len(b"".join(line.split()).decode("utf-8", "surrogatepass"))
        elif line.split():
            seen.add(line)
    out["lines"] = repeated / out["word_chars"]

    code = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    first = np.flatnonzero(~blank & np.r_[True, blank[:-1]])
    size = np.add.reduceat((begins & ~blank).astype(np.int64), first)
    runs = code
    for n in range(2, min(max(3, *run_lengths), len(words)) + 1):
        runs = runs[:-1] * _STEP + code[n - 1:]
        if n == 3 or n in run_lengths:
            often, later = _repeats(runs)
            if not later.any():  # nor does any longer run repeat
                break
            if n == 3:
                out["n_repeat_words"] = int(np.count_nonzero(_marked(often, n)))
            if n in run_lengths:
                out[f"run_{n}"] = float(size[_marked(later, n)].sum() / out["word_chars"])
    return out


def base_failed(found: dict[str, float]) -> bool:
    return found["n_words"] < MIN_WORDS or 100 * found["n_repeat_words"] > REPEAT_PERCENT * found["n_words"]


def passes(found: dict[str, float]) -> bool:
    """Whether a measured text keeps to all limits."""
    return (not base_failed(found) and found["lines"] <= LINE_LIMIT
            and all(found[f"run_{n}"] <= most for n, most in RUN_LIMITS.items()))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, the counts, base_failed, kept, and the coverages.

    Null and empty texts have no words and are not kept.
    """
    rows = docs.select(id_col, text_col)
    coverage = ["lines", *[f"run_{n}" for n in RUN_LIMITS]]
    schema = rows.select(id_col).schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    schema = schema.add("base_failed", "boolean").add("kept", "boolean")
    for name in coverage:
        schema = schema.add(f"repeated_{name}", "double")

    def run(batches):
        for batch in batches:
            found = [measure(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([f[m] for f in found], pa.int64()) for m in MEASURES],
                 pa.array(map(base_failed, found), pa.bool_()), pa.array(map(passes, found), pa.bool_()),
                 *[pa.array([f[c] for f in found], pa.float64()) for c in coverage]], names=schema.names)

    return rows.mapInArrow(run, schema)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text passes, with all their columns."""
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array([passes(measure(text.as_py())) for text in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules on all stored documents."""
    return quality_report(read(spark, folder, "documents"))
