"""Document operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from renewal_health.llm import (
    exact_dedup, mixing, near_duplicates, packing, quality_classifier, quality_rules,
    repeated_passages, sharding, token_counts, token_files,
)
from renewal_health.llm.common import numbered
from renewal_health.llm.components import components
from renewal_health.llm.encoding import Encoder, read_tokenizer

WORD = re.compile("[^\x20\x09-\x0D]+")
# The last columns clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, score double, id long, size long"


def _texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages, null, empty and very long ones."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7)))
    base = [[word() for _ in range(draw.choice([3, 30, 120, 400]))] for _ in range(40)]
    passage = [word() for _ in range(60)]
    texts: dict[int, str | None] = {i: " ".join(w) for i, w in enumerate(base)}
    for i in range(40, 90):
        words = list(draw.choice(base))
        for _ in range(draw.choice([0, 1, 4])):
            words[draw.randrange(len(words))] = word()
        at = draw.randrange(len(words))
        if draw.random() < 0.3:
            words[at:at] = passage * draw.choice([1, 2])
        texts[i] = draw.choice([" ", "\n", "  "]).join(words)
    texts |= {90: None, 91: "", 92: " \n ", 93: texts[3], 94: "\t" + texts[3].upper(),
              95: "same " * 30_000, 96: "a\n\na\nb # a", 97: "x" * 100_000,
              98: "a <|endoftext|> b<|endoftext|>c  <|endoftext|>\n<|endoftext|> d"}
    return texts


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", 0.5, 1, 1)
            for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2 if i % 9 else None) for i in TEXTS], "doc_id long, quality int")


def _by_id(result):
    rows = result.collect()
    assert len(rows) == len(TEXTS)
    return {r["doc_id"]: r for r in rows}


def test_components(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 102), (5, 5)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 102, 103: 102}


def test_numbers_have_no_gaps(spark):
    df = spark.range(1000).withColumn("g", F.when(F.col("id") % 10 > 0, F.col("id") % 3))
    rows = numbered(df, "g", ["id"], "n", rows_per_task=70).groupBy("g").agg(
        F.count("*").alias("rows"), F.countDistinct("n").alias("distinct"), F.max("n").alias("last"))
    assert all(r["rows"] == r["distinct"] == r["last"] + 1 for r in rows.collect())


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates(docs, weak):
    groups = defaultdict(list)
    for i, text in TEXTS.items():
        groups["".join(WORD.findall(text or ""))].append(i)
    digest = (lambda c: (F.length(c) % 3).cast("string")) if weak else exact_dedup.sha256
    got = _by_id(exact_dedup.exact_duplicates(docs, digest=digest))
    for text, members in groups.items():
        keep = min(members, key=lambda i: (-len(TEXTS[i] or ""), i))
        for i in members:
            row = got[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (keep, len(members), i == keep)
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_with_repeated_rows(docs):
    kept = exact_dedup.drop_exact_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert kept.count() == len({"".join(WORD.findall(t or "")) for t in TEXTS.values()})


@pytest.fixture(params=[7, 8, 200])
def shuffle_partitions(spark, request):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, request.param)
    yield request.param
    spark.conf.set(key, before)


def test_near_duplicates(docs, shuffle_partitions, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TOKENS", 300)
    monkeypatch.setattr(near_duplicates, "POPULAR", 3)
    lower = {i: i + 32 for i in range(65, 91)}
    sets = {}
    for i, text in TEXTS.items():
        words = WORD.findall((text or "").translate(lower))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for i in sorted(sets):
        for k in sets:
            common = len(sets[i] & sets[k])
            if common and 100 * common >= 80 * len(sets[i] | sets[k]) and root[i] != root[k]:
                old, new = max(root[i], root[k]), min(root[i], root[k])
                root = {n: new if r == old else r for n, r in root.items()}
    got = _by_id(near_duplicates.near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {
        i: (len(sets[i]), root[i]) for i in sets}


def test_repeated_passages(docs):
    windows = lambda words: [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
    first: dict[tuple, int] = {}
    got = _by_id(repeated_passages.without_repeats(docs))
    for i in sorted(TEXTS):
        words = WORD.findall(TEXTS[i] or "")
        gone = set()
        for k, window in enumerate(windows(words)):
            if first.setdefault(hash(window), i) < i:
                gone.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_text"]) == (
            len(words), len(gone), kept)


def test_repeated_passages_under_shared_ids(spark):
    """Made-up texts; two of them share an id, two have none, one row is there twice."""
    words = lambda name, n: [f"{name}{k}" for k in range(n)]
    first, second, third = words("a", 70), words("b", 55), words("c", 60)
    rows = [(1, first), (1, second + words("d", 5)), (1, first), (2, words("e", 3) + second),
            (3, first[10:] + third), (None, third), (None, words("f", 9) + third), (4, first[:49])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    got = {(r["doc_id"], r["n_words"], r["n_removed"], r["kept_text"])
           for r in repeated_passages.without_repeats(docs.repartition(3)).collect()}
    left = {3: words("e", 3), 4: []}
    assert got == {(i, len(w), len(w) - len(left.get(n, w)), " ".join(left.get(n, w)))
                   for n, (i, w) in enumerate(rows)}


def test_factors_are_the_longest():
    """A text of two passages that follow each other, each from another earlier text."""
    hashes = [5, 6, 7, 8, 1, 2, 3, 5, 6, 7, 9, 1, 2, 3]
    ids = [1] * 4 + [2] * 3 + [3] * 7
    at = [0, 1, 2, 3, 0, 1, 2] + list(range(7))
    block = np.array([hashes, ids, ids, at])[:, ::-1]
    assert sorted(zip(*(x.tolist() for x in repeated_passages.parse(block)))) == [
        (3, 3, 0, 52, 1, 0), (3, 3, 4, 56, 2, 0)]


def test_rule_counts(docs):
    got = _by_id(quality_rules.judge_documents(docs))
    for i, text in TEXTS.items():
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        places = defaultdict(list)
        for k in range(len(words) - 7):
            places[tuple(words[k:k + 8])].append(k)
        twice = {n for p in places.values() if len(p) > 1 for k in p for n in range(k, k + 8)}
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"],
                row["n_repeat_words"]) == (
            len(words), len("".join(words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(twice))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(twice) > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_rules_and_classifier_tell_good_from_bad(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rules = quality_rules.rule_verdicts(spark, folder).join(labels, "doc_id")
    assert rules.filter("quality = 0").agg(F.avg(F.col("kept").cast("int"))).first()[0] < 0.05
    assert rules.filter("quality = 1 and not base_failed").agg(
        F.avg(F.col("kept").cast("int"))).first()[0] > 0.99
    scores = quality_classifier.document_quality(spark, folder).join(labels, "doc_id")
    right = scores.filter("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert right.first()[0] > 0.98


def test_scores_of_odd_rows(docs, labels):
    scores = _by_id(quality_classifier.quality_scores(docs, labels))
    assert all(0 <= r["score"] <= 1 for r in scores.values())
    assert all(abs(r["score"] - 0.5) < 0.01 for r in _by_id(
        quality_classifier.quality_scores(docs, labels.limit(0))).values())


def test_token_files_and_counts(spark, docs, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 1000)
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(read_tokenizer())
    ids = {i: whole.encode(t or "", add_special_tokens=False).ids for i, t in TEXTS.items()}
    token_files.write_token_files(docs, f"{scratch}/tokens", read_tokenizer())
    got = _by_id(token_files.read_token_files(spark, f"{scratch}/tokens"))
    start = 0
    for i in sorted(TEXTS):
        raw = b"".join(x.to_bytes(4, "little") for x in [*ids[i], 0])
        assert tuple(got[i]) == (i, start, len(ids[i]) + 1, zlib.crc32(raw))
        start += len(ids[i]) + 1
    sizes = [len(x) for x in ids.values()]
    for r in token_counts.length_histogram(token_counts.token_lengths(docs, read_tokenizer())).collect():
        limit = r["length"]
        assert r["documents"] == sizes.count(limit)
        assert r["truncated_tokens"] == sum(min(s, limit) for s in sizes)
        assert r["documents_longer"] == sum(s > limit for s in sizes)
        assert r["tokens_longer"] == sum(s for s in sizes if s > limit)


def test_encoder_agrees_on_white_space():
    texts = ["", " ", " a  b", "a\n b c", "x  y z ", "it's 12 3!", "a  b", "　a b", "tab\t c"]
    own = Encoder(read_tokenizer(), room=5)
    whole = own._whole(texts)
    assert own.encode(texts) == whole and own.encode(texts[::-1]) == whole[::-1]


def test_bucket_limits_are_optimal():
    import itertools

    import numpy as np

    draw = random.Random(3)
    lengths = np.array(sorted(draw.sample(range(1, 400), 12)))
    counts = np.array([draw.randint(1, 50) for _ in lengths], float)
    cost = lambda limits: sum(c * (min(x for x in limits if x >= n) - n) for n, c in zip(lengths, counts))
    best = min(cost([*cut, lengths[-1]]) for cut in itertools.combinations(lengths[:-1], 3))
    assert cost(packing.bucket_limits(lengths, counts, 4)) == best


def test_batches_hold_their_budget(spark):
    lengths = spark.createDataFrame([(i, (i * 37) % 500) for i in range(2000)] + [(-1, 9000), (None, 3)],
                                    "id long, tokens long")
    packed = packing.pack(lengths, buckets=5, tokens_per_batch=2000)
    batches = packed.groupBy("bucket", "batch").agg(
        F.count("*").alias("n"), F.countDistinct("place").alias("places"), F.min("padding").alias("low"))
    rows = batches.collect()
    assert sum(r["n"] for r in rows) == 2002
    assert all(r["n"] == r["places"] and r["low"] >= 0 and (r["n"] * r["bucket"] <= 2000 or r["n"] == 1)
               for r in rows)


def test_mix_meets_its_targets(spark):
    rows = [(i, 1 + i % 7, "big" if i % 10 else None, "en" if i % 3 else "de") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "id long, tokens long, source string, lang string")
    mixed = mixing.mix(docs, ["source", "lang"], {"source": {"big": 0.8, "(null)": 0.2},
                                                  "lang": {"en": 0.5, "de": 0.5}}, kept_share=0.3)
    kept = mixed.filter("sampled").toPandas()
    total = kept["tokens"].sum()
    assert mixed.count() == 20_000 and abs(total / docs.agg(F.sum("tokens")).first()[0] - 0.3) < 0.02
    assert abs(kept[kept["lang"] == "en"]["tokens"].sum() / total - 0.5) < 0.03
    assert abs(kept[kept["source"] == "big"]["tokens"].sum() / total - 0.8) < 0.03


def test_mix_meets_its_targets_on_skewed_data(spark):
    rows = [(i, 20 + i % 7, "hot" if i % 3 == 0 else f"s{i % 19}", "en" if i % 8 < 5 else f"l{i % 3}")
            for i in range(30_000)]
    docs = spark.createDataFrame(rows, "id long, tokens long, source string, lang string")
    mixed = mixing.mix(docs, ["source", "lang"])
    kept = mixing.repeated(docs, mixed, "id")
    assert kept.columns == docs.columns
    before, after = docs.toPandas(), kept.toPandas()
    total = after["tokens"].sum()
    assert abs(total / before["tokens"].sum() - mixing.KEPT_SHARE) < 0.02
    for column in ("source", "lang"):
        target = mixing.tempered(before.groupby(column)["tokens"].sum())
        share = after.groupby(column)["tokens"].sum() / total
        assert (share - target).abs().max() < 0.01


def test_shards_are_balanced(docs):
    many = docs.withColumn("doc_id", F.explode(F.array(*[F.col("doc_id") + 100 * k for k in range(40)])))
    many = many.filter("length(text) < 50000 or text is null")
    shards = sharding.balanced_shards(many, 4).groupBy("shard").agg(
        F.sum("size").alias("size"), F.count("*").alias("n"), F.countDistinct("slot").alias("slots"),
        F.max("slot").alias("last")).collect()
    sizes = [r["size"] for r in shards]
    assert len(shards) == 4 and max(sizes) < 1.02 * min(sizes)
    assert all(r["n"] == r["slots"] == r["last"] + 1 for r in shards)


def test_shards_keep_equal_texts_together(spark):
    # Made-up texts: 300 groups of 1 to 40 copies, and one group larger than a shard.
    texts = [f"{g} " * 50 for g in range(300) for _ in range(1 + g % 40)] + ["large " * 40] * 3_000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.balanced_shards(docs, 8).join(docs, "doc_id")
    spread = rows.groupBy("text").agg(F.countDistinct("shard").alias("shards")).filter("shards > 1")
    assert [r["text"][:5] for r in spread.collect()] == ["large"]
    sizes = [r["n"] for r in rows.groupBy("shard").agg(F.sum("size").alias("n")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.02 * min(sizes)


def test_empty_table(docs, labels):
    none = docs.limit(0)
    tokenizer = read_tokenizer()
    for result in (exact_dedup.exact_duplicates(none), near_duplicates.near_duplicates(none),
                   repeated_passages.without_repeats(none), quality_rules.judge_documents(none),
                   quality_classifier.quality_scores(none, labels), sharding.balanced_shards(none, 8),
                   mixing.mixed_documents(none), packing.packed_documents(none, tokenizer),
                   token_counts.length_histogram(token_counts.token_lengths(none, tokenizer))):
        assert result.count() == 0


def test_every_named_source_gets_its_target(spark):
    """More sources than are weighed one by one without targets."""
    rows = [(i, 10, f"s{i % 40}", "mine") for i in range(8_000)]
    docs = spark.createDataFrame(rows, "id long, tokens long, source string, copies string")
    wanted = {f"s{k}": (k + 1) / 820 for k in range(40)}
    mixed = mixing.mix(docs.drop("copies"), ["source"], {"source": wanted}, 0.8, values_per_column=4)
    got = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum("copies")).collect()}
    for source, share in wanted.items():
        assert abs(got[source] / 6_400 - share) < 0.01
    sample = mixing.repeated(docs, mixed, "id")
    assert sample.columns == docs.columns
    assert sample.count() == sum(got.values())


def test_encoder_forgets_before_memory_is_full():
    """Pieces of 200 characters, as in scripts without spaces; made up for the test."""
    draw = random.Random(8)
    own = Encoder(read_tokenizer(), room=1 << 20)
    for _ in range(10):
        texts = [" ".join("".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(200))
                          for _ in range(5)) for _ in range(40)]
        assert own.encode(texts) == own._whole(texts)
        kept = sum(len(k) + len(v or b"") for k, v in own._known.items())
        assert kept <= 1 << 20
