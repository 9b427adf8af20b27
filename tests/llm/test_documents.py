"""Exact copies, near copies, mixing, shards, quality rules and language model scores against plain Python."""

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from hirelake.llm import exact_dedup, jaccard_join, neural_lm, quality, sharding, source_mix
from tests.compare import assert_same
from tests.llm.rows import documents, empty, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies_match_sql(spark, duck, sf001):
    duck.execute(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    assert_same(exact_dedup.document_copies(spark, sf001), duck, exact_dedup.EXACT_COPIES_SQL)


@pytest.mark.parametrize("filter_bits", [128, exact_dedup.FILTER_BITS])
def test_exact_copies_with_a_full_and_a_large_filter(spark, filter_bits):
    docs = documents(spark, [(None, "no id", "s0", None), (7, "no id", "s0", None), (7, "no id", "s0", None)])
    rows = exact_dedup.exact_copies(docs, filter_bits=filter_bits).collect()
    groups = collections.defaultdict(list)
    for row in docs.collect():
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "").encode()).hexdigest()].append(row.doc_id)
    assert len(rows) == docs.count()
    for row in rows:
        ids = groups[row.text_sha256]
        assert row.group_size == len(ids) and row.keep_id == min(i for i in ids if i is not None)
    assert sum(r.kept for r in rows) == len(groups)
    left = exact_dedup.drop_exact_copies(docs, filter_bits=filter_bits)
    assert left.columns == docs.columns and left.count() == len(groups)


def brute_groups(docs, words, percent):
    sets = []
    for row in docs:
        w = WORD.findall(lower(row.text))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(docs)))
    links = [0] * len(docs)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    first = {}
    for r, row in zip(root, docs):
        first[r] = min(first.get(r, row.doc_id), row.doc_id)
    return {(row.doc_id, len(s), first[r], n) for row, s, r, n in zip(docs, sets, root, links)}


@pytest.mark.parametrize("block", [2000, 3])
def test_near_copies_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    chain = [(400 + i, " ".join(prose(9, 300).split()[10 * i:10 * i + 200]), "s0", None) for i in range(6)]
    docs = documents(spark, chain)
    found = jaccard_join.near_duplicates(docs, words=4, percent=85)
    assert {tuple(r) for r in found.collect()} == brute_groups(docs.collect(), 4, 85)


def test_near_copies_leave_one_row_each(spark):
    docs = documents(spark)
    left = jaccard_join.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {c for _, _, c, _ in brute_groups(docs.collect(), 5, 80)}


def test_near_copies_go_by_row_where_ids_are_missing_or_repeated(spark):
    copy = lambda seed, end: prose(seed, 200) + f" end {end}"
    rows = [(1, copy(50, 1)), (None, copy(50, 2)), (None, prose(51, 200)), (2, copy(52, 1)), (3, copy(52, 2)),
            (3, prose(53, 200)), (None, copy(54, 1)), (None, copy(54, 2))]
    left = jaccard_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in left} - {rows[6], rows[7]} == {rows[0], rows[2], rows[3], rows[5]}
    assert len(left) == 5


def test_any_two_similar_sets_share_a_key():
    limit = jaccard_join.Threshold(80)
    for size in (1, 5, 9, 40, 400, 3000):
        words = [f"w{i}" for i in range(size + 4)]
        for changed in range(0, size, max(1, size // 7)):
            other = words[:changed] + ["new"] + words[changed + 1:]
            a, b = (jaccard_join.shingle_set(" ".join(w), 5) for w in (words, other))
            shared = len(set(a.tolist()) & set(b.tolist()))
            if limit.similar(shared, len(a), len(b)) and shared < len(a):
                assert set(limit.keys(a).tolist()) & set(limit.keys(b).tolist())


def test_similarities_too_low_for_the_size_bands_are_refused():
    with pytest.raises(ValueError, match="from 63 to 100"):
        jaccard_join.Threshold(62)


def test_mix_meets_targets_within_limits(spark):
    docs = documents(spark, [(500, "tiny source", "s9", None)])
    rows = source_mix.mix_sources(docs, [5, 2, 1]).collect()
    size = {r.doc_id: len(WORD.findall(r.text or "")) for r in docs.collect()}
    source = {r.doc_id: r.source for r in docs.collect()}
    order = sorted({s for s in source.values() if s}) + [None]
    has = {s: sum(size[i] for i in size if source[i] == s) for s in order}
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    goal, open_ = {}, set(order)
    while open_:  # share by weight, fix those above their limit, share the rest again
        left, total = sum(has.values()) - sum(goal.values()), sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / total > 3 * has[s]}
        goal |= {s: 3 * has[s] if s in above else left * weight[s] / total for s in above or open_}
        open_ -= above or set(open_)
    taken = collections.Counter()
    for r in rows:
        assert r["size"] == size[r.doc_id] and r.taken <= 3 * r["size"]
        assert math.isclose(r.target, goal[source[r.doc_id]], rel_tol=1e-9)
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - goal[s]) <= 1 for s in order)
    assert sorted(rows) == sorted(source_mix.mix_sources(docs, [5, 2, 1]).collect())
    assert source_mix.repeat_rows(docs, [5, 2, 1]).columns == docs.columns


def test_sources_smaller_than_a_block_get_their_target(spark):
    docs = documents(spark, [(500, "tiny source", "s9", None)])
    taken, target = collections.Counter(), {}
    source = {r.doc_id: r.source for r in docs.collect()}
    for r in source_mix.mix_sources(docs, [5, 2, 1], blocks=16, shards=4).collect():
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert (r.shard is not None) == (r.taken > 0)
    assert all(abs(taken[s] - target[s]) <= max(1, source_mix.SLACK * target[s]) for s in target)
    assert abs(taken["s9"] - target["s9"]) <= 1
    assert source_mix.repeat_rows(docs, [5, 2, 1], blocks=16).filter("doc_id = 500").count() == 3


def test_blocks_go_to_the_highest_quotients(spark):
    target = {"0a": 5310.0, "0b": 2000.0, "0c": 999.0, "0d": 12.0, "1": 40.5}
    goals = spark.createDataFrame([(s, 10_000, t) for s, t in target.items()], "source string, source_size long, target double")
    won = collections.Counter()
    for _ in range(300):
        won[max(target, key=lambda s: target[s] / (won[s] + 0.5))] += 1
    rows = source_mix.block_quotas(goals, 300, 10).collect()
    assert collections.Counter(r.source for r in rows if r.won) == +won
    assert {r.shard for r in rows} == set(range(10)) and ("0d", 0, False) in {r[:3] for r in rows}


def test_mix_takes_the_blocks_that_were_won(spark):
    docs = spark.createDataFrame([(i, prose(i, 100), f"s{i % 5 // 2}") for i in range(1000)], "doc_id long, text string, source string")
    rows = source_mix.mix_sources(docs, [5, 2, 1], blocks=1001).collect()
    taken, target = collections.Counter(), {}
    for r in rows:
        taken[f"s{r.doc_id % 5 // 2}"] += r.taken
        target[f"s{r.doc_id % 5 // 2}"] = r.target
    block = sum(target.values()) / 1001
    for s in target:  # whole blocks, not the exact target
        assert abs(taken[s] / block - round(taken[s] / block)) < 0.01 and 1 < abs(taken[s] - target[s]) <= 0.02 * target[s]


def test_shards_match_the_mixture(spark):
    docs = documents(spark)
    rows = sharding.mixture_shards(docs, 5).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    shards = collections.defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    counts = [len(s) for s in shards.values()]
    assert sum(counts) == docs.count() and max(counts) - min(counts) <= 1
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    mixes = [collections.Counter(source[r.doc_id] for r in s) for s in shards.values()]
    assert all(max(m[s] for m in mixes) - min(m[s] for m in mixes) <= 2 for s in set(source.values()))


def test_quality_counts_match_plain_python(spark):
    repeated = "\n".join(["the same line of nine words stands here again"] * 9)
    docs = documents(spark, [(600, repeated, "s0", None), (601, prose(1, 300) + "\n" + "# | x\n" * 3, "s0", None)])
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in quality.quality_report(docs).collect():
        words, lines = WORD.findall(text[r.doc_id]), [x for x in text[r.doc_id].split("\n") if WORD.search(x)]
        places = collections.defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i:i + 3])].append(i)
        inside = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
        assert not (r.kept and r.base_failed)
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert set(range(10, 40)) <= kept and not kept & {300, 301, 302, 303, 600}


def test_scores_by_count_are_exact_and_the_model_beats_them(spark, monkeypatch):
    monkeypatch.setattr(neural_lm, "LEAST_COUNT", 400)  # many counts take the joined way
    line = "one two three four five six seven eight nine ten"
    docs = documents(spark, [(1000 + i, " ".join([line] * 40), "s0", None) for i in range(150)])
    rows = neural_lm.score_texts(docs).collect()
    tokens = {r.doc_id: [*WORD.findall(lower(r.text)), None] for r in docs.collect()}
    counts = collections.Counter()
    for i, own in tokens.items():
        if zlib.crc32(str(i).encode()) % 7 != 2:
            counts.update(own)
    total = sum(counts.values())
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        want = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert math.isclose(r.base_score, want, rel_tol=1e-9, abs_tol=1e-9)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_every_repeated_word_depends_on_its_context(spark):
    pairs = [f"left{i} right{i}" for i in range(1500)]  # 3,000 words, all equally frequent
    docs = spark.createDataFrame([(i, " ".join(pairs[i % 7:] + pairs[:i % 7])) for i in range(12)], "doc_id long, text string")
    model = neural_lm.train_model(docs, neural_lm.token_counts(docs))
    codes = jaccard_join.word_codes(" ".join(pairs))
    words = model.entries(codes)
    assert len(set(words.tolist())) == 3000
    after = lambda context, word: model.log10(np.stack(np.broadcast_arrays(words[context], words[context + 1], word)))
    everything = np.arange(len(model.within))
    assert math.isclose((10 ** after(0, everything)).sum(), 1, rel_tol=1e-3)
    assert (after(0, words) != after(700, words)).all()


def test_texts_hashed_together_keep_their_own_tokens():
    texts = ["a b  A", "", " \n", "x\ny", "", "é"]
    codes, sizes = neural_lm.text_tokens(texts)
    assert sizes.tolist() == [4, 1, 1, 3, 1, 2]
    alone = [np.r_[jaccard_join.word_codes(text), neural_lm.END] for text in texts]
    assert codes.tolist() == np.concatenate(alone).tolist()


def test_log_sums_of_large_scores():
    table = np.float32([[300], [-300], [1], [299]])
    guess = np.float32([[1], [0.1], [-1], [0], [2]])
    scores = guess.astype(np.float64) @ table.T
    assert np.allclose(neural_lm._log_sum(guess, table), np.logaddexp.reduce(scores, axis=1), rtol=1e-5)
    assert np.allclose(neural_lm._log_sum(guess, -np.abs(table) * 9), np.logaddexp.reduce(guess.astype(np.float64) @ (-np.abs(table) * 9).T, axis=1), rtol=1e-5)


def test_empty_tables(spark):
    none = empty(spark)
    for result in (exact_dedup.exact_copies(none), jaccard_join.near_duplicates(none), source_mix.mix_sources(none, [5, 2, 1]),
                   sharding.mixture_shards(none, 3), quality.quality_report(none), neural_lm.score_texts(none)):
        assert result.count() == 0
