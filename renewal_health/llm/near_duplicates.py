"""Exact join of documents whose sets of word shingles have a Jaccard index of 0.8 or more.

Of two such sets, each lacks at most a fifth of the other. So if the tokens of both are put
in one global order, the first fifth (and one) of each set, its prefix, has a token in
common, whatever the order. The join uses this in two steps.

1. The order puts a fixed 40 % of all hash values first, and there the rarest tokens.
   Counts of these tokens over all documents show at once that most documents have a prefix
   of tokens found nowhere else, hence no partner. The others are clustered: by the number
   of rare tokens that two have in common, and by popular tokens in their prefixes.
2. Inside a cluster, candidates must have common prefix tokens under several further orders
   at the same time. What passes all of them is compared in full.

Documents with equal sets are one class throughout, however many they are. Links that would
join two documents already connected are not looked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_health.llm.common import keep_rows, partitions, read_documents, staged
from renewal_health.llm.components import components
from renewal_health.llm.text_arrays import U64, Ranges, few_rows, mixed, words_of

SHINGLE = 5
_LOW = U64(int(0.4 * 2 ** 64))
_FLUSH = 1_000_000
BLOCK_TOKENS = 1_500_000
POPULAR = 8


def prefix_length(n):
    """One more than what a partner of a set of n tokens may lack."""
    return n - (4 * n + 4) // 5 + 1


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text; a text under five words has one, or none."""
    for part in words_of(texts, lower=True):
        ranges = Ranges(part.hashes)
        shingles = ranges.windows(SHINGLE)
        for a, b in zip(part.first[:-1], part.first[1:]):
            if b - a >= SHINGLE:
                yield np.unique(shingles[a:b - SHINGLE + 1])
            else:
                yield ranges.of(np.array([a]), np.array([b]))[:b - a]


def set_class(shingles: np.ndarray) -> int:
    """A 64-bit name of the set."""
    total = np.array([shingles.sum(dtype=U64) + U64(len(shingles))])
    return int(mixed(total).view(np.int64)[0])


_SIGNATURES = ("id long, cls long, n int, n_low int, bucket int, tokens binary, owners binary")


def _signatures(docs: DataFrame, buckets: int) -> DataFrame:
    """A row per document (id, class, size, tokens in the low part) and, in rows of their own,
    the tokens to count: arrays by bucket of the hash values."""

    def routed(tokens: list[np.ndarray], owners: list[int]) -> pa.RecordBatch:
        all_tokens = np.concatenate(tokens)
        owner = np.repeat(np.array(owners, np.int64), [len(t) for t in tokens])
        bucket = ((all_tokens >> U64(32)) % U64(buckets)).astype(np.int32)
        bucket += buckets * (all_tokens >= _LOW)
        order = np.argsort(bucket, kind="stable")
        found, first = np.unique(bucket[order], return_index=True)
        small = all_tokens.astype(np.uint32)[order]
        cut = lambda values: pa.array([x.tobytes() for x in np.split(values, first[1:])], pa.binary())
        none = pa.nulls(len(found))
        return pa.RecordBatch.from_arrays(
            [none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.int32()),
             none.cast(pa.int32()), pa.array(found, pa.int32()), cut(small), cut(owner[order])],
            ["id", "cls", "n", "n_low", "bucket", "tokens", "owners"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, owners, seen, waiting = [], [], set(), 0
        for batch in few_rows(batches):
            rows = []
            for shingles in shingle_sets(batch["text"]):
                n, low = len(shingles), int(np.searchsorted(shingles, _LOW))
                name = set_class(shingles) if n else None
                rows.append((name, n, low))
                if n and name not in seen:
                    seen.add(name)
                    tokens.append(shingles[:low] if low >= prefix_length(n) else shingles)
                    owners.append(name)
                    waiting += len(tokens[-1])
                if waiting > _FLUSH:
                    yield routed(tokens, owners)
                    tokens, owners, seen, waiting = [], [], set(), 0
            names, sizes, lows = zip(*rows) if rows else ((), (), ())
            none = pa.nulls(len(rows))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(names, pa.int64()), pa.array(sizes, pa.int32()),
                 pa.array(lows, pa.int32()), none.cast(pa.int32()), none.cast(pa.binary()),
                 none.cast(pa.binary())],
                ["id", "cls", "n", "n_low", "bucket", "tokens", "owners"])
        if tokens:
            yield routed(tokens, owners)

    return staged(docs.mapInArrow(scan, _SIGNATURES), "shingle-signatures")


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    parts = [np.frombuffer(x.as_py(), kind) for x in column]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _shared_tokens(signatures: DataFrame, buckets: int) -> DataFrame:
    """Tokens found in two classes or more: arrays (owner, token, classes) by owner's bucket."""

    def count(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        tokens, owners = _joined(table["tokens"], np.uint32), _joined(table["owners"], np.int64)
        order = np.lexsort((owners, tokens))
        tokens, owners = tokens[order], owners[order]
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1])
        tokens, owners = tokens[new], owners[new]
        _, which, classes = np.unique(tokens, return_inverse=True, return_counts=True)
        shared = classes[which] > 1
        rows = np.column_stack([owners[shared], (bucket << 32) + tokens[shared].astype(np.int64),
                                classes[which][shared]])
        home = np.mod(rows[:, 0], buckets).astype(np.int32)  # as pmod does, also below 0
        order = np.argsort(home, kind="stable")
        found, first = np.unique(home[order], return_index=True)
        parts = np.split(rows[order], first[1:]) if len(found) else []
        return pa.table({"home": pa.array(found, pa.int32()),
                         "rows": pa.array([p.tobytes() for p in parts], pa.binary())})

    return (signatures.filter("bucket is not null").select("bucket", "tokens", "owners")
            .groupBy("bucket").applyInArrow(count, "home int, rows binary"))


def _candidate_tokens(shared: DataFrame, classes: DataFrame, buckets: int) -> DataFrame:
    """What `_candidates` needs of the classes that may have partners, by token bucket.

    Arrays with a column for each shared token: class, token, size of the class's set, tokens
    a partner must share with it at least, how many popular ones it has, and whether this
    is one. Popular tokens are listed only in prefixes, and only for classes that could have
    a partner by popular tokens alone.
    """

    def choose(rows: pa.Table, sizes: pa.Table) -> pa.Table:
        owner, token, count = _joined(rows["rows"], np.int64).reshape(-1, 3).T
        late = (token >> 32) >= buckets
        order = np.lexsort((token, count, late, owner))
        owner, token, late, count = owner[order], token[order], late[order], count[order]
        names = sizes["cls"].to_numpy()
        by_name = np.argsort(names)
        at = by_name[np.searchsorted(names, owner, sorter=by_name)]
        n, low = sizes["n"].to_numpy()[at], sizes["n_low"].to_numpy()[at]
        first, end = np.searchsorted(owner, owner), np.searchsorted(owner, owner, "right")

        def per_class(flags: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(flags)])
            return sums[end] - sums[first]

        # Tokens of one class only come first in each part of the order.
        shared_early = per_class(~late)
        place = np.arange(len(owner)) - first
        rank = np.where(late, n - (end - first) + place, low - shared_early + place)
        prefix, popular = prefix_length(n), count > POPULAR
        needed, many = np.maximum(1, low - prefix + 1), per_class(popular)
        kept = ((low - shared_early < prefix)
                & (~popular | ((rank < prefix) & (many >= needed))))
        found = np.column_stack([owner, token, n, needed, many, popular])[kept]
        home = (found[:, 1] >> 32) % few
        order = np.argsort(home, kind="stable")
        homes, starts = np.unique(home[order], return_index=True)
        parts = np.split(found[order], starts[1:]) if len(homes) else []
        return pa.table({"home": pa.array(homes, pa.int32()),
                         "rows": pa.array([p.T.tobytes() for p in parts], pa.binary())})

    few = _few(buckets)
    home = F.pmod(F.col("cls"), F.lit(buckets)).cast("int")
    return (shared.groupBy("home").cogroup(classes.withColumn("home", home).groupBy("home"))
            .applyInArrow(choose, "home int, rows binary"))


def _few(buckets: int) -> int:
    """Buckets for the tokens of possible partners, which are far fewer."""
    return max(1, buckets // 8)


def _candidates(tokens: DataFrame) -> DataFrame:
    """Edges (a, b) between classes; two linked classes are always connected by some.

    Classes that share a token of at most POPULAR classes are paired, and the tokens that
    each pair shares are counted. A pair stays if these and the popular ones could be as
    many as a link takes. Classes that share a popular token are all tied to one of them.
    """

    def pair(table: pa.Table) -> pa.Table:
        rows = np.hstack([np.frombuffer(x.as_py(), np.int64).reshape(6, -1)
                          for x in table["rows"]])
        owner, token, size, needed, many, popular = rows[:, np.lexsort((rows[0], rows[1]))]
        hub = np.searchsorted(token, token)
        tied = np.flatnonzero((popular == 1) & (hub < np.arange(len(token))))
        left, right = [], []
        short = np.flatnonzero(popular == 0)
        for step in range(1, POPULAR):
            near = short[:len(short) - step]
            near = near[token[near] == token[short[step:]]] if len(short) > step else near[:0]
            if not len(near):
                break
            far = near + step
            fits = (5 * size[near] >= 4 * size[far]) & (5 * size[far] >= 4 * size[near])
            left.append(near[fits])
            right.append(far[fits])
        a = np.concatenate([hub[tied], *left]).astype(np.int64)
        b = np.concatenate([tied, *right]).astype(np.int64)
        order = np.lexsort((owner[b], owner[a]))
        a, b = a[order], b[order]
        new = np.ones(len(a), bool)
        new[1:] = (np.diff(owner[a]) != 0) | (np.diff(owner[b]) != 0)
        first = np.flatnonzero(new)
        common = np.diff(np.append(first, len(a)))
        surely = np.logical_or.reduceat(popular[b] == 1, first) if len(first) else common > 0
        a, b = a[first], b[first]
        return pa.table({
            "a": owner[a], "b": owner[b], "common": common + np.where(surely, 1 << 40, 0),
            "missing": np.maximum(needed[a], needed[b]) - np.minimum(many[a], many[b])})

    pairs = tokens.groupBy("home").applyInArrow(pair, "a long, b long, common long, missing long")
    return pairs.groupBy("a", "b").agg(
        F.sum("common").alias("common"), F.max("missing").alias("missing")
    ).filter("common >= missing").select("a", "b")


def linked(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of `sets` with an index of 0.8 or more that connect all sets so linked.

    A set is compared with the candidates outside its component. It is enough to do so
    until the sets not yet compared are all in one component.
    """
    m, sizes = len(sets), np.array([len(s) for s in sets])
    ends, lengths = np.cumsum(sizes), prefix_length(sizes)
    values, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ids = ids.astype(np.int32)
    owner = np.repeat(np.arange(m, dtype=np.int32), sizes)
    front = np.arange(len(ids), dtype=np.int32) < np.repeat(
        (ends - sizes + lengths).astype(np.int32), sizes)
    prefixes = []
    for order in ((mixed(values), counts), (mixed(~values), counts), (mixed(values ^ _LOW),)):
        rank = np.empty(len(values), np.int32)
        rank[np.lexsort(order)] = np.arange(len(values), dtype=np.int32)
        # Owner and rank in one number, sorted in place: no further arrays of all tokens.
        ranked = owner.astype(np.int64)
        ranked <<= 32
        ranked |= rank[ids]
        ranked.sort()
        ranked = ranked[front]
        tokens, owners = ranked.astype(np.int32), (ranked >> 32).astype(np.int32)
        by_token = np.argsort(tokens, kind="stable")
        prefixes.append((tokens[by_token], owners[by_token],
                         np.split(tokens, np.cumsum(lengths)[:-1])))
    del owner, front, ranked
    component, waiting, inside = np.arange(m), np.ones(m, bool), np.zeros(len(values), bool)
    pairs = []
    while True:
        rest = np.flatnonzero(waiting)
        if not len(rest) or (component[rest] == component[rest[0]]).all():
            return pairs
        x = rest[np.argmin(np.bincount(component, minlength=m)[component[rest]])]
        waiting[x] = False
        possible = ((component != component[x]) & (5 * sizes >= 4 * sizes[x])
                    & (4 * sizes <= 5 * sizes[x]))
        for tokens, owners, own in prefixes:
            a, b = np.searchsorted(tokens, own[x]), np.searchsorted(tokens, own[x], "right")
            hit = np.zeros(m, bool)
            steps = np.arange((b - a).sum()) + np.repeat(a - np.cumsum(b - a) + (b - a), b - a)
            hit[owners[steps]] = True
            possible &= hit
        candidates = np.flatnonzero(possible)
        inside[ids[ends[x] - sizes[x]:ends[x]]] = True
        for y in candidates:
            if component[y] != component[x]:
                common = int(np.count_nonzero(inside[ids[ends[y] - sizes[y]:ends[y]]]))
                if 100 * common >= 80 * (sizes[x] + sizes[y] - common):
                    pairs.append((int(x), int(y)))
                    component[component == component[y]] = component[x]
        inside[ids[ends[x] - sizes[x]:ends[x]]] = False


def _links(docs: DataFrame, clusters: DataFrame, buckets: int) -> DataFrame:
    """Connecting links (a, b) between the classes of each cluster.

    `clusters`: cluster, cls, id (of a document of the class), n. A cluster with more than
    BLOCK_TOKENS tokens is cut into blocks, and every two blocks meet in a task of their own.
    """
    blocks = clusters.groupBy("cluster").agg(
        F.ceil(F.sum("n") / BLOCK_TOKENS).cast("int").alias("blocks"))
    members = clusters.join(blocks, "cluster").select(
        F.col("id").alias("_id"), "cluster", "cls", "blocks")

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            sets = list(shingle_sets(batch["text"]))
            same = pa.array([len(s) > 0 and set_class(s) == c
                             for s, c in zip(sets, batch["cls"].to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch["cluster"], batch["cls"], batch["blocks"],
                 pa.array([s.tobytes() for s in sets], pa.binary())],
                ["cluster", "cls", "blocks", "shingles"]).filter(same)

    own = F.pmod(F.xxhash64("cls"), F.col("blocks")).cast("int")
    sets = (docs.join(members, docs["id"].eqNullSafe(F.col("_id")))
            .select("cluster", "cls", "blocks", "text")
            .mapInArrow(load, "cluster long, cls long, blocks int, shingles binary")
            .withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .filter("other != own or blocks = 1")  # two blocks are compared inside, too
            .withColumn("part", F.struct("cluster", F.least("own", "other").alias("low"),
                                         F.greatest("own", "other").alias("high")))
            .withColumn("part", F.xxhash64("part"))
            .withColumn("task", F.when(F.col("blocks") > 1, F.col("part"))
                        .otherwise(F.pmod("cluster", F.lit(8 * buckets)))))

    def compare(table: pa.Table) -> pa.Table:
        names, parts = table["cls"].to_numpy(), table["part"].to_numpy()
        shingles = [np.frombuffer(x.as_py(), U64) for x in table["shingles"]]
        order = np.lexsort((names, parts))
        pairs = []
        for rows in np.split(order, np.flatnonzero(np.diff(parts[order])) + 1):
            rows = rows[np.concatenate([[True], np.diff(names[rows]) != 0])]
            if len(rows) > 1:
                pairs += [(names[rows[i]], names[rows[j]])
                          for i, j in linked([shingles[r] for r in rows])]
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return sets.select("task", "part", "cls", "shingles").groupBy("task").applyInArrow(
        compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, n_shingles and component_id.

    Words are compared without regard to the case of A-Z. component_id is the smallest id
    reachable over links. Null texts and texts without words have no shingles and no links;
    so each is its own component. Repeated rows are equal sets, hence linked. An empty table
    gives no rows.
    """
    buckets = partitions(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).cast("string").alias("text"))
    signatures = _signatures(rows, buckets)
    listed = signatures.filter("bucket is null").select("id", "cls", "n", "n_low")
    classes = staged(listed.filter("cls is not null").groupBy("cls").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("n_low").alias("n_low")),
        "shingle-classes")
    tokens = _candidate_tokens(_shared_tokens(signatures, buckets), classes, buckets)
    clusters = components(_candidates(tokens))
    clusters = clusters.select(F.col("node").alias("cls"), F.col("root").alias("cluster"))
    found = components(_links(rows, clusters.join(classes, "cls"), buckets))
    rooted = staged(classes.join(found, F.col("cls") == F.col("node"), "left").select(
        "cls", "id", F.coalesce("root", "cls").alias("root")), "rooted-classes")
    smallest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    named = rooted.join(smallest, "root").select(F.col("cls").alias("_cls"), "component_id")
    return listed.join(named, F.col("cls") == F.col("_cls"), "left").select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The rows of `docs`, unchanged, with the smallest id of each component."""
    found = near_duplicates(docs, id_col, text_col)
    return keep_rows(docs, found.filter(F.col(id_col).eqNullSafe(F.col("component_id"))), id_col)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near duplicates of each other."""
    return near_duplicates(read_documents(spark, data_dir))
