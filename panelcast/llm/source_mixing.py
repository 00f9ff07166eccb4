"""Mixing overlapping sources to target weights by min-cost flow.

A document may belong to several sources. Documents with the same membership
pattern are interchangeable to the mix, so the corpus enters the optimisation
as one row per pattern: its words. A flow network sends those words to the
sources' quotas. Taking a document once is free and every repetition costs
more than the one before, so the cheapest flow repeats as little as it can and
spreads repetitions evenly.

The flow says how many words each pattern contributes; a seeded hash order of
its documents says which. The cut is found on a histogram of the hash, then
exactly within one cell of it, so no task sorts a whole source and reruns agree.

Limits: the driver handles one row per membership pattern, never documents.

Defined results for odd input: a null text has no words and is taken 0 times;
a null source is a source of its own, last in order; rows repeated in full are
counted as often as they occur; an empty table gives an empty mix. Extra
columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.text import whole, word_count
from panelcast.llm.workspace import stored

CELL_BITS = 12
WEIGHTS = (3.0, 1.0, 2.0)


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   max_repeats: int = 2) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words. No target exceeds ``max_repeats`` times its
    source; what it cannot take goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, rest, targets = share * sum(sizes.values()), set(order), {}
    while rest:
        total = sum(weight[s] for s in order if s in rest)
        over = {s for s in rest if left * weight[s] / total >= max_repeats * sizes[s]}
        if not over:
            return targets | {s: left * weight[s] / total for s in rest}
        targets |= {s: float(max_repeats * sizes[s]) for s in over}
        left -= sum(targets[s] for s in over)
        rest -= over
    return targets


def route(supply: dict[tuple, int], quotas: dict[str | None, float], max_repeats: int = 2) -> dict[tuple, int]:
    """Words to take from each membership pattern, by the cheapest flow that fills most quotas.

    Successive shortest paths. All arcs into a pattern have the cost of their
    repetition, and a path never undoes words of a cheaper repetition for a
    dearer one, so filling level after level with augmenting paths is optimal.
    """
    room = {s: round(q) for s, q in quotas.items()}
    sent: dict[tuple[tuple, str | None], int] = {}
    holders: dict[str | None, list[tuple]] = {}
    for pattern in supply:
        for s in pattern:
            holders.setdefault(s, []).append(pattern)
    taken = dict.fromkeys(supply, 0)
    for _ in range(max_repeats):
        for start, words in supply.items():
            free = words
            while free:
                # Breadth first over patterns: send to a source, or push another pattern's words out of it.
                came, queue, end = {start: None}, deque([start]), None
                while queue and end is None:
                    pattern = queue.popleft()
                    for s in pattern:
                        if room[s] > 0:
                            end = (pattern, s)
                            break
                        for other in holders[s]:
                            if other not in came and sent.get((other, s), 0) > 0:
                                came[other] = (pattern, s)
                                queue.append(other)
                if end is None:
                    break
                path, (pattern, s) = [end], end
                amount = min(free, room[s])
                while came[pattern] is not None:
                    before, via = came[pattern]
                    amount = min(amount, sent[pattern, via])
                    path.append((pattern, via, before))
                    pattern = before
                room[s] -= amount
                sent[end] = sent.get(end, 0) + amount
                for pushed, via, before in path[1:]:
                    sent[pushed, via] -= amount
                    sent[before, via] = sent.get((before, via), 0) + amount
                free -= amount
                taken[start] += amount
    return taken


def select_documents(docs: DataFrame, wanted: DataFrame, seed: int) -> DataFrame:
    """``docs`` (pattern, size, ...) with ``copies``, so that each pattern gives about its ``wanted`` words.

    ``wanted`` has pattern, copies (taken of every document) and extra, the
    words to come from documents that are taken once more.
    """
    place = F.xxhash64(F.lit(seed), "doc_id", "size")
    rows = docs.withColumn("place", place).withColumn("cell", F.shiftrightunsigned("place", 64 - CELL_BITS))
    below = F.sum("words").over(Window.partitionBy("pattern").orderBy("cell")
                                .rowsBetween(Window.unboundedPreceding, -1))
    cells = (rows.groupBy("pattern", "cell").agg(F.sum("size").alias("words"))
             .withColumn("below", F.coalesce(below, F.lit(0)))
             .join(wanted, "pattern"))
    cut = (cells.where((F.col("below") < F.col("extra")) & (F.col("below") + F.col("words") >= F.col("extra")))
           .select("pattern", F.col("cell").alias("cut"), "below"))
    # One row per pattern, as counted on the driver.
    plan = F.broadcast(wanted.join(cut, "pattern", "left"))
    marked = rows.join(plan, "pattern")
    inside = marked.where(F.col("cell") == F.col("cut"))
    running = F.sum("size").over(Window.partitionBy("pattern").orderBy("place", "doc_id")
                                 .rowsBetween(Window.unboundedPreceding, 0))
    chosen = (marked.where(~F.col("cell").eqNullSafe(F.col("cut")))
              .withColumn("more", F.when(F.col("cell") < F.col("cut"), 1).otherwise(0))
              .unionByName(inside.withColumn("more", F.when(F.col("below") + running <= F.col("extra"), 1)
                                             .otherwise(0))))
    chosen = stored(chosen.drop("cell", "cut", "below"), "mix")
    # What is still missing is less than the next document; the one that comes nearest to it fills the gap.
    gaps = (chosen.groupBy("pattern").agg((F.first("extra") - F.sum(F.col("size") * F.col("more"))).alias("gap"))
            .where(F.col("gap") > 0))
    miss = F.abs(F.col("size") - F.col("gap"))
    last = (chosen.where(F.col("more") == 0).join(F.broadcast(gaps), "pattern").where(miss < F.col("gap"))
            .groupBy("pattern").agg(F.min(F.struct(miss, "place")).alias("best"))
            .select("pattern", F.col("best.place").alias("last")))
    more = F.col("more") + F.when(F.col("place") == F.col("last"), 1).otherwise(0)
    return (chosen.join(F.broadcast(last), "pattern", "left")
            .withColumn("copies", (F.col("copies") + more).cast("int"))
            .drop("place", "extra", "more", "last"))


def mix_sources(docs: DataFrame, sources: Column | None = None, weights: tuple[float, ...] = WEIGHTS,
                share: float = 1.5, max_repeats: int = 2, seed: int = 7) -> DataFrame:
    """doc_id, sources, size, source_size, target and copies of every row of ``docs``.

    ``sources`` gives a document's array of sources, by default the one in
    column ``source``. For a document of several sources, source_size and
    target are sums over them.
    """
    member = F.array(F.col("source")) if sources is None else F.array_sort(F.array_distinct(sources))
    sized = stored(docs.select("doc_id", member.alias("pattern"), word_count(whole("text")).alias("size")), "sizes")
    supply = {tuple(r["pattern"]): r["words"]
              for r in sized.groupBy("pattern").agg(F.sum("size").alias("words")).collect()}
    sizes: dict[str | None, int] = {}
    for pattern, words in supply.items():
        for s in pattern:
            sizes[s] = sizes.get(s, 0) + words
    quotas = source_targets(sizes, weights, share * sum(supply.values()) / max(1, sum(sizes.values())), max_repeats)
    taken = route(supply, quotas, max_repeats)
    rows = [(list(p), taken[p] // max(1, w), taken[p] % max(1, w), sum(sizes[s] for s in p), sum(quotas[s] for s in p))
            for p, w in supply.items()]
    wanted = docs.sparkSession.createDataFrame(
        rows, "pattern array<string>, copies long, extra long, source_size long, target double")
    return (select_documents(sized, wanted, seed)
            .select("doc_id", F.col("pattern").alias("sources"), "size", "source_size", "target", "copies"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it."""
    copies = mix_sources(docs, **settings).where(F.col("copies") > 0) \
        .groupBy("doc_id", "size").agg(F.max("copies").alias("copies"))
    same = (F.col("d.doc_id").eqNullSafe(F.col("m.doc_id"))) & (word_count(whole(F.col("d.text"))) == F.col("m.size"))
    return (docs.alias("d").join(copies.alias("m"), same)
            .select(F.struct("d.*").alias("row"), F.explode(F.sequence(F.lit(1), F.col("m.copies"))))
            .select("row.*"))
