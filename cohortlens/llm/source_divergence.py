"""Which terms set a source apart from its language, and which sources differ most.

Terms are counted by source in each task and written out once, text and digest
side by side. Counting reads and shuffles the fixed-width digests only. The least
and greatest text of a digest show whether different terms share it; those few
are split by their text. Text is joined back only for the terms that are returned.
Sources are few beside terms; their names and totals pass through Spark's driver.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.arrow import map_rows
from cohortlens.session import new_run_dir

#: Shares are whole numbers out of this.
SCALE = 1_000_000_000
#: Distinct terms a task counts before it hands them on.
_TERMS_HELD = 1 << 20
_SHARES_AT_ONCE = 1 << 21
_BUCKETS = 64

# A term is a run of ASCII letters and characters beyond ASCII: A-Z fold to a-z, the rest of ASCII separates.
_FOLDED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _filled(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def count_terms(docs: DataFrame, sources: dict[str, list[str]]) -> DataFrame:
    """``lang, term, docs, places, times`` from each task, for documents with ``lang``, ``source`` and ``text`` as binary.

    ``places`` are positions in ``sources[lang]`` of the sources that hold the
    term, ``times`` its occurrences there and ``docs`` the documents that hold it.
    """
    numbers = {(lang, source): i for lang, names in sources.items() for i, source in enumerate(names)}

    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        times: defaultdict[tuple, Counter] = defaultdict(Counter)
        holders: defaultdict[str, Counter] = defaultdict(Counter)
        held = 0
        for lang, source, text in incoming:
            terms = text.translate(_FOLDED).split()
            group = times[lang, source]
            held -= len(group)
            group.update(terms)
            held += len(group)
            holders[lang].update(set(terms))
            if held >= _TERMS_HELD:
                yield from flushed(times, holders)
                held = 0
        yield from flushed(times, holders)

    def flushed(times: dict[tuple, Counter], holders: dict[str, Counter]) -> Iterator[tuple]:
        for lang, docs in holders.items():
            found: dict[bytes, tuple[list[int], list[int]]] = {term: ([], []) for term in docs}
            for source in sources[lang]:
                place = numbers[lang, source]
                for term, n in times.pop((lang, source), {}).items():
                    places, counts = found[term]
                    places.append(place)
                    counts.append(n)
            for term, (places, counts) in found.items():
                yield lang, term, docs[term], places, counts
        holders.clear()

    return map_rows(docs, rows, "lang string, term binary, docs bigint, places array<int>, times array<bigint>")


def _share(n: Column | str, total: Column | str, kept: Column | str) -> Column:
    """``1 + floor(SCALE * (n + 1) / (total + kept))``, exact for any count."""
    n, total, kept = (F.col(c) if isinstance(c, str) else c for c in (n, total, kept))
    return F.lit(1) + F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"),
                                      (total + kept).cast("decimal(20,0)"))


def divergence(p: Column, q: Column) -> Column:
    """``floor((p - q)^2 / q)`` of two shares."""
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_sums(terms: DataFrame, totals: dict[str, list[int]]) -> DataFrame:
    """``lang, place, other, value``: divergence of every two sources of a language, summed over the terms of each task.

    ``terms`` has ``lang`` and ``sources``, the (place, n) that hold the term;
    ``totals`` has each source's sum of counts over its kept terms, each plus one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(each), len(each)), np.int64) for lang, each in totals.items()}
        for batch in batches:
            langs, lists = batch.columns
            for lang in langs.unique().to_pylist():
                mine = lists.filter(pc.equal(langs, lang))
                found = mine.flatten()
                term = np.repeat(np.arange(len(mine)), pc.list_value_length(mine).to_numpy())
                place, n = found.field("place").to_numpy(), found.field("n").to_numpy() + 1
                n = n.astype(object) if n.max() > 1 << 33 else n  # beyond 64 bits once scaled
                total = np.array(totals[lang], np.int64)
                share = np.tile(1 + SCALE // total, (len(mine), 1))
                share[term, place] = 1 + n * SCALE // total[place]
                step = max(1, _SHARES_AT_ONCE // len(total) ** 2)
                for at in range(0, len(share), step):
                    p, q = share[at : at + step, :, None], share[at : at + step, None, :]
                    sums[lang] += ((p - q) ** 2 // q).sum(axis=0)
        for lang, values in sums.items():
            for place, line in enumerate(values):
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(line)), pa.array(np.full(len(line), place, np.int32)),
                    pa.array(np.arange(len(line), dtype=np.int32)), pa.array(line),
                ], ["lang", "place", "other", "value"])

    return terms.mapInArrow(run, "lang string, place int, other int, value bigint")


def _stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` as written: later readers take only the columns they need, and its size is known."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _first(rows: DataFrame, rank: Column, order: list[Column], limit: int) -> DataFrame:
    """The rows of each source whose rank is within ``limit``; ranks are cut in buckets of digests first."""
    bucket = F.pmod("digest", F.lit(_BUCKETS))
    for keys in (["lang", "place", bucket], ["lang", "place"]):
        rows = rows.withColumn("rank", rank.over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= limit)
    return rows


def audit_sources(
    docs: DataFrame, min_docs: int = 3, top: int = 200, digest_bits: int = 64,
    lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    A language keeps the terms found in at least ``min_docs`` of its documents.
    Counts plus one, over their sum, are a source's shares of the kept terms; a
    term's divergence is the squared difference of two shares over the second.
    Part ``pair`` ranks the language's other sources (``item``) by their summed
    divergence; part ``term`` has the ``top`` terms more frequent in the source
    than in its language. Equal values rank by the bytes of their item.

    Null languages, sources and texts are empty text. Repeated rows count as
    often as they occur. A source without kept terms still takes part in
    ``pair``; one alone in its language has no rows there. The work for pairs
    grows with the square of a language's sources, as their number does.
    ``digest_bits`` below 64 only makes shared digests more frequent.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "source-divergence")
    given = docs.select(_filled(lang_col).alias("lang"), _filled(source_col).alias("source"), _filled(text_col).cast("binary").alias("text"))
    sources: dict[str, list[str]] = {}
    for lang, source in sorted(map(tuple, given.select("lang", "source").distinct().collect())):
        sources.setdefault(lang, []).append(source)

    digest = F.shiftright(F.xxhash64("term"), 64 - digest_bits)
    counted = _stored(count_terms(given, sources).withColumn("digest", digest), f"{folder}/terms")
    # Among d terms about d * d / 2**65 digests are shared, so this stays tiny.
    shared = counted.groupBy("digest").agg(F.min("term").alias("first"), F.max("term").alias("last"))
    shared = F.broadcast(_stored(shared.where("first <> last").select("digest"), f"{folder}/shared-digests"))
    found = ["lang", "digest", "docs", "places", "times"]
    alone = counted.select(*found).join(shared, "digest", "left_anti").withColumn("split", F.lit(None).cast("binary"))
    apart = counted.join(shared, "digest").select(*found, F.col("term").alias("split"))

    # Tasks have combined their counts already, so one shuffle by term serves both groupings.
    each = alone.unionByName(apart).repartition("lang", "digest").select(
        "lang", "digest", "split", "docs", F.posexplode(F.arrays_zip("places", "times")).alias("i", "at")
    )
    by_source = each.groupBy("lang", "digest", "split", F.col("at.places").alias("place")).agg(
        F.sum("at.times").alias("n"), F.sum(F.when(F.col("i") == 0, F.col("docs")).otherwise(0)).alias("docs")
    )
    kept = by_source.groupBy("lang", "digest", "split").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("place", "n")).alias("sources")
    )
    kept = _stored(kept.where(F.col("docs") >= min_docs).drop("docs"), f"{folder}/kept-terms")

    langs = {lang: (terms, n) for lang, terms, n in kept.groupBy("lang").agg(F.count("digest"), F.sum("lang_n")).collect()}
    in_source = kept.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.place").agg(F.sum("s.n"))
    totals = {(lang, place): n for lang, place, n in in_source.collect()}
    sizes = spark.createDataFrame(
        [(lang, i, source, totals.get((lang, i), 0), *langs.get(lang, (0, 0)))
         for lang, names in sources.items() for i, source in enumerate(names)],
        "lang string, place int, source string, total bigint, kept bigint, lang_total bigint",
    )

    above = (
        kept.select("lang", "digest", "split", "lang_n", F.explode("sources").alias("s"))
        .select("lang", "digest", "split", "lang_n", "s.place", "s.n").join(sizes, ["lang", "place"])
        .select("lang", "place", "digest", "split", _share("n", "total", "kept").alias("p"),
                _share("lang_n", "lang_total", "kept").alias("q"))
        .where("p > q").select("lang", "place", "digest", "split", divergence(F.col("p"), F.col("q")).alias("value"))
    )
    # Equal values at the limit all stay until their texts are known.
    likely = _stored(_first(above, F.rank(), [F.desc("value")], top), f"{folder}/likely-terms")
    texts = counted.select("digest", "term").join(likely.select("digest"), "digest", "left_semi").groupBy("digest").agg(F.min("term").alias("text"))
    named = likely.join(texts, "digest").withColumn("item", F.coalesce("split", "text"))
    term_part = _first(named, F.row_number(), [F.desc("value"), F.asc("item")], top).join(sizes, ["lang", "place"])

    sums = _pair_sums(kept.select("lang", "sources"), {
        lang: [totals.get((lang, i), 0) + langs[lang][0] for i in range(len(names))] for lang, names in sources.items() if lang in langs
    })
    others = sizes.select("lang", F.col("place").alias("other"), F.col("source").alias("item"))
    pair_part = sizes.join(others, "lang").where("place <> other").join(
        sums.groupBy("lang", "place", "other").agg(F.sum("value").alias("value")), ["lang", "place", "other"], "left"
    ).fillna(0, ["value"])
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pair_part.select("lang", "source", F.lit("pair").alias("part"), "item", "value", ranked.alias("rank")).unionByName(
        term_part.select("lang", "source", F.lit("term").alias("part"), F.col("item").cast("string").alias("item"), "value", "rank")
    )
