"""Near duplicates by bottom-k sketches of word shingles.

One hash function orders all shingles, and a document's sketch keeps its ``k``
smallest hashes. Two documents are compared only if inverted lists bring them
together; sketches then estimate their Jaccard similarity and the full sets
decide.

Inverted lists hold runs of three neighbouring values of a sketch rather than
single values: the bottom of a common shingle is shared by everybody, a run of
three by hardly anybody but copies. Of two sets with a similarity of 0.8, the
chance to share no run among 48 values is below one in ten million.

Documents with equal sets are one class from the start. In a long list, which a
much-copied text produces, members are not all paired with each other. Each
meets those of the list's most typical members that its sketch resembles most:
edited copies resemble the original more than one another, and what they have in
common lies there. This joins most of a group with work that is linear in the
length of the list.

Links that remain, between members of a long list that are still apart, are then
searched for exactly. With all shingles in one order, rarest first, two similar
sets share one among the first fifth of each, and their places there bound how
much else they can share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.components import connected_components, free_shuffles
from shopsight.llm.text import documents, lower_ascii, words
from shopsight.session import cut_lineage

SKETCH = 48
RUN = 3
#: Longest list in which all members are paired; longer ones have ``TYPICAL`` members, and every other meets ``BEST`` of them.
SHORT_LIST = 64
TYPICAL = 64
BEST = 24
#: Per cent by which an estimate may fall short, which is beyond five standard errors.
SLACK = 30
#: Ids that are sent to every task, some 10 MB; more are joined by a shuffle.
FEW_IDS = 1_000_000
#: Hash buckets by which shingles are counted.
BUCKETS = 1 << 16
#: Members of a long list that share a key.
PART = 1000


def shingles(text: Column, size: int) -> Column:
    """64-bit hashes of the distinct runs of ``size`` words; a shorter text is one shingle, no words are none."""
    split = words(lower_ascii(text))
    return F.transform(F.array(split), lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
        F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - size + 1, F.lit(1))),
                                     lambda i: F.xxhash64(F.slice(w, i, size))))))[0]


def runs(sketch: Column, n: Column) -> Column:
    """Keys of the runs in a sketch. Sets of up to three have no near relative but their equals.

    Sets of four and five can differ in the middle value, which leaves runs of two.
    """
    def of(length: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(sketch) - length + 1), lambda i: F.xxhash64(F.slice(sketch, i, length)))

    return (F.when(n <= 3, F.array().cast("array<bigint>")).when(n == 4, of(2))
            .when(n == 5, F.concat(of(2), of(RUN))).otherwise(of(RUN)))


def label_near_duplicates(docs: DataFrame, shingle: int = 2, percent: int = 80, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per input row.

    Documents are linked if their shingle sets overlap by at least ``percent``
    (80 or more) per cent of their union; ``component_id`` is the smallest id
    reachable over links, and that document is kept. Null and empty texts are
    linked with nothing. Rows that repeat an id belong together with it. A
    null id is never the smallest.
    """
    texts = documents(docs, doc_id, text)
    sets = texts.select("doc_id", shingles(F.col("text"), shingle).alias("set")).select("doc_id", F.sort_array("set").alias("set"))
    sketched = cut_lineage(sets.select(
        "doc_id", F.size("set").cast("long").alias("n"),
        F.when(F.size("set") > 0, F.struct(F.xxhash64("set").alias("x"), F.xxhash64(F.lit(1), "set").alias("y"))).alias("class"),
        F.slice("set", 1, SKETCH).alias("sketch")))
    classes = cut_lineage(sketched.where("class is not null and doc_id is not null").groupBy("class").agg(
        F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")))

    entries = inverted_lists(classes)
    pairs = cut_lineage(candidates(classes, entries, percent))
    free_shuffles(docs.sparkSession)
    components = connected_components(confirmed(leading(pairs, percent), texts, shingle, percent))
    # Whole sets travel with every pair that is compared, so pairs that are joined by now are left out.
    own, theirs = components.toDF("a", "one"), components.toDF("b", "other")
    apart = pairs.join(own, "a", "left").join(theirs, "b", "left").where(
        F.coalesce("one", "a") != F.coalesce("other", "b")).select("a", "b")
    components = connected_components(confirmed(apart, texts, shingle, percent).union(components.select("id", "component_id")))
    missed = cut_lineage(confirmed(still_apart(entries, components, texts, shingle, percent), texts, shingle, percent))
    free_shuffles(docs.sparkSession)
    if not missed.isEmpty():
        components = connected_components(missed.union(components.select("id", "component_id")))
    named = classes.select("class", "id").join(components, "id", "left").select(
        "class", F.coalesce("component_id", "id").alias("component_id"))
    return sketched.join(named, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def inverted_lists(classes: DataFrame) -> DataFrame:
    """(run, id, n, members) of every run that several classes have."""
    entries = classes.select("id", "n", F.explode(F.array_distinct(runs(F.col("sketch"), F.col("n")))).alias("run"))
    lists = entries.groupBy("run").agg(F.count("*").alias("members")).where("members > 1")
    return cut_lineage(entries.join(lists, "run"))


def candidates(classes: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, likeness), a < b, that inverted lists bring together and whose sizes and sketches allow the similarity."""
    short = entries.where(F.col("members") <= SHORT_LIST).select("run", "id", "n")
    near = short.toDF("run", "a", "na").join(short.toDF("run", "b", "nb"), "run").where(
        (F.col("a") < F.col("b")) & alike(F.col("na"), F.col("nb"), percent)).select("a", "b").distinct()

    # Similar sets share several runs. If one of these has a short list, that list has paired them; so only documents
    # with several long lists matter here. Each meets typical members of its longest and of its shortest one.
    long = entries.where(F.col("members") > SHORT_LIST)
    enough = long.groupBy("id", "n").count().where(F.col("count") >= fewest_shared(F.col("n"))).select("id")
    long = cut_lineage(long.join(enough, "id", "left_semi"))
    order, own = F.struct("members", "run"), F.struct("run", F.ceil(F.col("members") / PART).alias("parts"))
    described = classes.select("id", "n", "sketch")
    met = long.groupBy("id").agg(F.array_distinct(F.array(F.max_by(own, order), F.min_by(own, order))).alias("lists")).select(
        "id", F.inline("lists"))
    guests = met.join(described, "id").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    # The more of its runs others share, the closer a document is to what a group has in common.
    weights = long.groupBy("id").agg(F.sum("members").alias("weight"))
    seats = (long.select("run", "id").join(met.select("run", "parts").distinct(), "run").join(weights, "id")
             .groupBy("run", "parts", F.pmod(F.xxhash64("id"), F.lit(TYPICAL)).alias("seat"))
             .agg(F.max_by("id", F.struct("weight", "id")).alias("id")).join(described, "id")
             .groupBy("run", "parts").agg(F.collect_list(F.struct("id", "n", "sketch")).alias("others"))
             .select("run", "others", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")))
    able = F.filter("others", lambda x: (x["id"] != F.col("id")) & alike(x["n"], F.col("n"), percent))
    ranked = F.sort_array(F.transform(able, lambda x: F.struct(
        likeness(x["sketch"], F.col("sketch")).alias("likeness"), x["id"].alias("id"))), False)
    far = guests.join(seats, ["run", "part"]).select(
        "id", F.inline(F.slice(ranked, 1, BEST)).alias("likeness", "other")).where(
        F.col("likeness") >= (percent - SLACK) / 100).select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"), "likeness")
    return promising(near, classes, percent).union(far).distinct()


def leading(pairs: DataFrame, percent: int) -> DataFrame:
    """For each document, the pair with the likest other one and that with the smallest id among the likely ones.

    Small ids are what many members of a group have in common, so these pairs
    join most of it.
    """
    both = pairs.select("a", "b", "likeness").union(pairs.select("b", "a", "likeness")).toDF("id", "other", "likeness")
    chosen = both.groupBy("id").agg(F.max_by("other", F.struct("likeness", "other")).alias("likest"),
                                    F.min(F.when(F.col("likeness") >= percent / 100, F.col("other"))).alias("least"))
    return chosen.select("id", F.explode(F.array_compact(F.array("likest", "least"))).alias("other")).select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def still_apart(entries: DataFrame, components: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Distinct pairs (a, b), a < b, of different components, with all similar ones whose common runs have long lists."""
    placed = entries.where(F.col("members") > SHORT_LIST).join(components, "id", "left").select(
        "run", "id", F.coalesce("component_id", "id").alias("component"))
    mixed = placed.groupBy("run").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    members = cut_lineage(placed.join(mixed, "run", "left_semi").select(F.col("id").alias("doc_id"), "component").distinct())
    sets = texts.join(F.broadcast(members) if members.count() <= FEW_IDS else members, "doc_id").select(
        F.col("doc_id").alias("id"), "component", shingles(F.col("text"), shingle).alias("set")).dropDuplicates(["id"])
    first = cut_lineage(sets.select("id", "component", F.size("set").alias("n"), F.posexplode(rarest(sets, percent)).alias("place", "shingle")))
    spread = first.groupBy("shingle", "component").count().groupBy("shingle").agg(
        F.count("*").alias("components"), F.max_by("component", F.struct("count", "component")).alias("main")).where("components > 1")
    first = cut_lineage(first.join(spread.drop("components"), "shingle"))

    # All but the members of a shingle's largest component meet everybody who has it, in parts of bounded size.
    parts = first.groupBy("shingle").agg(F.ceil(F.count("*") / PART).alias("parts"))
    first = first.join(parts, "shingle")
    hosts = first.select("shingle", F.pmod(F.xxhash64("id"), "parts").alias("part"), F.col("id").alias("other"),
                         F.col("component").alias("theirs"), F.col("n").alias("m"), F.col("place").alias("at"))
    guests = first.where("component != main").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    # If this is the first shingle that both have, they share at most what follows it in either.
    most = F.least(F.col("n") - F.col("place"), F.col("m") - F.col("at"))
    return guests.join(hosts, ["shingle", "part"]).where(
        (F.col("component") != F.col("theirs")) & ((100 + percent) * most >= percent * (F.col("n") + F.col("m")))).select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def rarest(sets: DataFrame, percent: int) -> Column:
    """The first shingles of each ``set`` by an order that all sets share; similar sets have one of these in common.

    Any order is right, and one that begins with rare shingles leaves few to
    compare. Shingles are counted by hash bucket, so every task gets the same
    small table of counts and sorts its sets where they lie.
    """
    found = sets.select(F.explode("set").alias("x")).groupBy(F.pmod("x", F.lit(BUCKETS)).alias("bucket")).count().toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["count"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    @F.pandas_udf("array<bigint>")
    def first(column: pd.Series) -> pd.Series:
        return column.map(lambda x: x[np.lexsort((x, shared.value[x % BUCKETS]))[:len(x) - -(-len(x) * percent // 100) + 1]])

    return first("set")


def fewest_shared(n: Column) -> Column:
    """Runs that a set of ``n`` shares with any set of a similarity of 0.8, at the least.

    Whole sets in a sketch share at least 0.4 n - 2 runs. Sketches of larger ones share
    fewer than four with a chance of one in 80,000.
    """
    return F.least(F.lit(4), F.greatest(F.lit(1), F.floor(0.4 * n) - 2))


def alike(one: Column, other: Column, percent: int) -> Column:
    """Whether sets of these sizes can be so similar."""
    return 100 * F.least(one, other) >= percent * F.greatest(one, other)


def likeness(one: Column, other: Column) -> Column:
    """Estimated similarity of two sets: the bottom of their union is a random sample of it."""
    union = F.slice(F.array_sort(F.array_union(one, other)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(one, other), union)) / F.size(union)


def promising(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sketches do not rule the similarity out.

    Sets smaller than a sketch are known exactly.
    """
    one, other = classes.select("id", "sketch").toDF("a", "sa"), classes.select("id", "sketch").toDF("b", "sb")
    return pairs.join(one, "a").join(other, "b").select("a", "b", likeness(F.col("sa"), F.col("sb")).alias("likeness")).where(
        F.col("likeness") >= (percent - SLACK) / 100)


def confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar."""
    pairs = cut_lineage(pairs)
    needed = cut_lineage(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    if needed.count() <= FEW_IDS:
        needed = F.broadcast(needed)
    whole = (texts.join(needed, "doc_id", "left_semi").select("doc_id", shingles(F.col("text"), shingle).alias("set"))
             .dropDuplicates(["doc_id"]))
    shared = F.size(F.array_intersect("set", "other"))
    return (pairs.join(whole.toDF("a", "set"), "a").join(whole.toDF("b", "other"), "b")
            .where(100 * shared >= percent * (F.size("set") + F.size("other") - shared)).select("a", "b"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near duplicates; rows without an id are left out."""
    kept = label_near_duplicates(docs, shingle, percent, doc_id, text).where("kept").select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(kept, doc_id, "left_semi").dropDuplicates([doc_id])
