"""Personal data in texts: what fixed forms find, and what the words around it give away.

Mail addresses, network addresses, card and phone numbers of the usual forms are the seeds.
The words next to them ("call", "card no.") become patterns. A pattern is trusted for a kind
of data if nearly all identifiers next to it are of that kind. Identifiers of less usual
forms next to trusted patterns are then taken as that kind, and tell about further patterns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from renewal_health.llm.common import read_documents, staged, text_or_empty

# The quantifiers that end in ++ don't try shorter matches, which can't succeed here, and
# a match starts where a run of its characters starts: long texts take linear time.
_NAME = "A-Za-z0-9._%+-"
_NAME_STARTS = f"(?:\\G|(?<![{_NAME}]))"
FORMS = {
    "email": f"{_NAME_STARTS}[{_NAME}]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
    "ip": "(?<![0-9])[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]++",
    "card": "(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": "\\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(FORMS)
# Texts without a match of these have none of the longer form, which is slower to look for.
_HINTS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": "\\+[0-9]"}
# Identifiers of any form: names with a written-out "at", and numbers of seven characters on.
_LOOSE = (f"{_NAME_STARTS}[{_NAME}]++ ?(?:@|\\(at\\)|\\[at\\]) ?[A-Za-z0-9][A-Za-z0-9.-]*"
          "|(?<![A-Za-z0-9.+-])[0-9(][0-9 ().-]{5,}[0-9](?![A-Za-z0-9])")
_LOOSE_HINT = "[0-9]{2}|@|[(\\[]at[)\\]]"

ROUNDS = 3
# Share of a pattern's identifiers that must be of one kind, with DOUBT more that are not.
TRUSTED = 0.8
DOUBT = 5
# Words around an identifier are looked for this many characters away at most.
REACH = 40


def _hits(text: Column, form: str, hint: str, kind: str) -> Column:
    """Matches of a form in a text, each with the length of the text between it and the last
    one, and with the text around it."""
    between = F.split(text, form, -1)
    found = F.regexp_extract_all(text, F.lit(form), F.lit(0))

    def entries(pair: Column) -> Column:
        return F.transform(pair["found"], lambda m, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("nth"), m.alias("value"),
            F.length(F.get(pair["between"], i)).cast("long").alias("gap"),
            F.right(F.get(pair["between"], i), F.lit(REACH)).alias("before"),
            F.left(F.get(pair["between"], i + 1), F.lit(REACH)).alias("after")))

    both = F.array(F.struct(found.alias("found"), between.alias("between")))
    return F.when(text.rlike(hint), F.flatten(F.transform(both, entries)))


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit fits the others, every second one from the right doubled."""
    digit = lambda i: F.substr(F.reverse(digits), i, F.lit(1)).cast("int")
    weighed = lambda i: F.when(i % 2 == 0, digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0)
                               ).otherwise(digit(i))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0),
                       lambda total, i: total + weighed(i)) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    """Whether a match is what its form suggests; matches of any form are."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    byte = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return (F.when(kind == "ip", value.rlike(f"^{byte}(?:\\.{byte}){{3}}$"))
            .when(kind == "card", F.when(size.between(16, 19), passes_luhn(digits)).otherwise(False))
            .when(kind == "phone", size.between(8, 15))
            .otherwise(True))


def _patterns(before: Column, after: Column) -> Column:
    """The word before, the two words before, and the word after; digits count as 0."""
    plain = lambda c: F.regexp_replace(F.lower(c), "[0-9]", "0")
    word = lambda side, text, form: F.concat(
        F.lit(side), F.regexp_extract(plain(text), form, 1))
    found = F.array(word("< ", before, "([^\\s]+)\\s*$"), word("<< ", before, "([^\\s]+\\s+[^\\s]+)\\s*$"),
                    word("> ", after, "^\\s*([^\\s]+)"))
    return F.filter(found, lambda p: ~p.rlike("^[<>]+ $"))


def mentions(found: DataFrame) -> DataFrame:
    """(row, kind, start, end, value, patterns): identifiers with their place in code points.

    Those of a usual form have its kind. The others have none and overlap none of them.
    """
    each = found.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    up_to = Window.partitionBy("row", "kind").orderBy("nth")
    placed = each.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(up_to))
    placed = placed.withColumn("start", F.col("end") - F.length("value")).filter(
        _is_valid(F.col("kind"), F.col("value")))
    is_seed = F.col("kind") != "any"
    by_place = Window.partitionBy("row").orderBy("start", is_seed.desc())
    earlier = by_place.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("row").orderBy(F.desc("start"), is_seed).rowsBetween(
        Window.unboundedPreceding, -1)
    seen = placed.withColumns({
        "seed_end": F.max(F.when(is_seed, F.col("end"))).over(earlier),
        "seed_start": F.min(F.when(is_seed, F.col("start"))).over(later)})
    free = (F.coalesce(F.col("seed_end") <= F.col("start"), F.lit(True))
            & F.coalesce(F.col("seed_start") >= F.col("end"), F.lit(True)))
    return seen.filter(is_seed | free).select(
        "row", F.when(is_seed, F.col("kind")).alias("kind"), "start", "end", "value",
        _patterns(F.col("before"), F.col("after")).alias("patterns"))


def _could_be(kind: Column, value: Column) -> Column:
    """Whether an identifier of an unusual form may be of a kind at all."""
    size = F.length(F.regexp_replace(value, "[^0-9]", ""))
    named = value.rlike("@|[(\\[]at[)\\]]")
    return (F.when(kind == "email", named)
            .when(kind == "ip", value.rlike("^[0-9]+(?:\\.[0-9]+)+$"))
            .when(kind == "card", ~named & size.between(13, 19))
            .otherwise(~named & size.between(7, 15)))


def discovered(named: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(value, found_kind): identifiers of unusual forms that trusted patterns give a kind.

    Patterns and identifiers form a graph, in which an edge counts once however often a text
    is copied. Each round weighs every pattern by the kinds known so far, then gives the
    identifiers next to trusted patterns the kind of the best one.
    """
    edges = staged(named.select("value", "kind", F.explode("patterns").alias("pattern"))
                   .distinct(), "pattern-edges")
    known = None
    for _ in range(rounds):
        told = edges.withColumn("weight", F.when(F.col("kind").isNotNull(), F.lit(1.0)))
        if known is not None:
            told = edges.join(known, "value", "left").select(
                "value", "pattern", F.coalesce("kind", "found_kind").alias("kind"),
                F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.col("score")).alias("weight"))
        shares = [F.struct((F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("weight"))), F.lit(0.0))
                            / (F.count("*") + DOUBT)).alias("score"), F.lit(k).alias("found_kind"))
                  for k in KINDS]
        trusted = staged(told.groupBy("pattern").agg(F.array_max(F.array(*shares)).alias("best"))
                         .filter(F.col("best.score") >= TRUSTED).select("pattern", "best.*"),
                         "trusted-patterns")
        known = staged(edges.filter("kind is null").join(trusted, "pattern")
                       .filter(_could_be(F.col("found_kind"), F.col("value"))).groupBy("value")
                       .agg(F.max(F.struct("score", "found_kind")).alias("best"))
                       .select("value", "best.*"), "found-identifiers")
    return known.select("value", "found_kind")


def _listed(spans: Column) -> Column:
    """kind:start:end of spans in the order of KINDS, then by place, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, KINDS)), s["order"]), s["start"].cast("string"),
        s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, seeds and spans, arrays of (order, start, end, found).

    `order` is the kind's place in KINDS; places count code points from 0, the end is not
    included. Spans with `found` set are of unusual forms and come from their context. Null
    and empty texts have no spans; repeated rows and null ids are rows like any other, and an
    empty table gives no rows.
    """
    text = text_or_empty(text_col)
    hits = [_hits(text, FORMS[k], _HINTS[k], k) for k in KINDS] + [_hits(text, _LOOSE, _LOOSE_HINT, "any")]
    none = F.array().cast("array<struct<kind:string,nth:int,value:string,gap:bigint,"
                          "before:string,after:string>>")
    found = staged(docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
        F.flatten(F.array(*[F.coalesce(h, none) for h in hits])).alias("hits")), "identifiers")
    named = staged(mentions(found), "mentions")
    seeds = named.filter("kind is not null").withColumn("found", F.lit(False))
    others = named.filter("kind is null").drop("kind").join(discovered(named), "value").select(
        *[F.col("found_kind").alias("kind") if c == "kind" else F.col(c) for c in named.columns],
        F.lit(True).alias("found"))
    order = reduce(lambda rest, k: F.when(F.col("kind") == k, KINDS.index(k)).otherwise(rest),
                   KINDS, F.lit(None).cast("int"))
    spans = seeds.unionByName(others).groupBy("row").agg(
        F.collect_list(F.struct(order.alias("order"), "start", "end", "found")).alias("spans"))
    empty = F.array().cast("array<struct<order:int,start:bigint,end:bigint,found:boolean>>")
    return found.select("id", "row").join(spans, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("spans", empty).alias("spans"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document has mail and network addresses, card and phone numbers."""
    found = find_personal_data(read_documents(spark, data_dir)).withColumn(
        "seeds", F.filter("spans", lambda s: ~s["found"]))
    orders = F.col("seeds.order")
    counts = [(F.size(orders) - F.size(F.array_remove(orders, i))).cast("long").alias(f"n_{k}")
              for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("seeds")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
