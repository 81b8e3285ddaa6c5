"""Which sources of a corpus use words unlike the rest of their language, and which differ most.

Words are counted by sorting pointers.  Every slice of texts keeps its bytes as Arrow delivers
them; pointers to the word starts are sorted by the bytes they point to, eight at a time, and
only pointers that are still equal are compared further.  A run of equal pointers then gives
how often a term occurs and in how many documents, for each source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillroll.llm.hashing import separators
from tillroll.operators.joins import bounded_broadcast
from tillroll.session import new_workspace

NOT_LETTERS = separators((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
SLICE_BYTES = 8 << 20
# Beyond so many equal bytes, terms are compared as a whole.
DEEPEST = 64
ONE = 1_000_000_000         # shares are stated in billionths


def sort_terms(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the terms at ``starts`` by their bytes; equal ones keep their order.

    Returns the order, and a flag per place that is true where a new term begins.  ``data``
    must go on for eight bytes after the last term, and terms hold no zero byte.
    """
    count = len(starts)
    words = np.ndarray((max(0, len(data) - 7),), ">u8", data, strides=(1,))
    order, begins = np.arange(count), np.zeros(count, bool)
    begins[:1] = True
    places, runs = np.arange(count), np.zeros(count, np.int64)
    depth = 0
    while len(places):
        some = order[places]
        left = lengths[some] - depth
        if depth >= DEEPEST:
            rest = [data[s + depth:s + n] for s, n in zip(starts[some], lengths[some], strict=True)]
            keys = np.unique(np.array(rest, object), return_inverse=True)[1].astype(np.uint64)
        else:
            cut = (8 * (8 - left.clip(1, 8))).astype(np.uint64)
            keys = np.where(left > 0, words[np.where(left > 0, starts[some] + depth, 0)].astype(np.uint64) >> cut << cut, np.uint64(0))
        by_key = np.lexsort((keys, runs)) if depth else np.argsort(keys, kind="stable")
        order[places], keys, left = some[by_key], keys[by_key], left[by_key]
        begins[places[1:]] |= keys[1:] != keys[:-1]
        begins[places[1:]] |= runs[1:] != runs[:-1]
        if depth >= DEEPEST:
            break
        # Go on with runs of several pointers of which some have bytes left.
        runs = np.cumsum(begins[places])
        sizes = np.bincount(runs)
        longest = np.zeros(len(sizes), np.int64)
        np.maximum.at(longest, runs, left)
        open_runs = (sizes > 1) & (longest > 8)
        places, runs = places[open_runs[runs]], runs[open_runs[runs]]
        depth += 8
    return order, begins


def count_slice(data: bytes, starts_of_texts: np.ndarray, groups: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of some texts laid end to end: the term, its group, occurrences and texts.

    ``starts_of_texts`` has one entry more than there are texts, ``groups`` one per text.
    """
    data = data.lower() + bytes(8)
    held = np.frombuffer(data, np.uint8)
    inside = ~NOT_LETTERS[held]
    new_text = np.zeros(len(held), bool)
    new_text[starts_of_texts] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | new_text))
    ends = np.flatnonzero(before & (~inside | new_text))
    texts = np.searchsorted(starts_of_texts, starts, side="right") - 1
    # Pointers of a group lie together, and in it those of a text, also after the sort.
    by_group = np.argsort(groups[texts], kind="stable")
    starts, ends, texts = starts[by_group], ends[by_group], texts[by_group]
    order, begins = sort_terms(data, starts, ends - starts)
    starts, ends, texts = starts[order], ends[order], texts[order]
    group = groups[texts]
    begins[1:] |= group[1:] != group[:-1]
    runs = np.flatnonzero(begins)
    first_in_text = begins.copy()
    first_in_text[1:] |= texts[1:] != texts[:-1]
    counts = np.diff(np.append(runs, len(starts)))
    in_texts = np.add.reduceat(first_in_text.astype(np.int64), runs) if len(runs) else counts
    sizes = (ends - starts)[runs]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    letters = held[np.repeat(starts[runs] - offsets[:-1], sizes) + np.arange(offsets[-1])]
    terms = pa.LargeStringArray.from_buffers(len(runs), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters.tobytes()))
    return terms.cast(pa.string()), group[runs], counts, in_texts


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["lang", "source", "term", "held", "docs"]
    for batch in batches:
        texts = batch.column(2).cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        labels = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], ["lang", "source"])
        known: dict[tuple, int] = {}
        groups = np.array([known.setdefault((row["lang"], row["source"]), len(known)) for row in labels.to_pylist()], np.int64)
        langs, sources = (pa.array([name[i] for name in known], pa.string()) for i in (0, 1))
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
            data = texts.buffers()[2][int(offsets[at]):int(offsets[end])].to_pybytes() if texts.buffers()[2] else b""
            for terms, group, counts, docs in _whole_texts(data, offsets[at:end + 1] - offsets[at], groups[at:end]):
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(group)), sources.take(pa.array(group)), terms, pa.array(counts), pa.array(docs)], names)
            at = end


def _whole_texts(data: bytes, starts: np.ndarray, groups: np.ndarray) -> Iterator[tuple]:
    """Count a slice; a text longer than a slice is counted in pieces, and once as a document."""
    if len(data) <= SLICE_BYTES:
        yield count_slice(data, starts, groups)
        return
    total: dict[str, int] = {}
    at = 0
    while at < len(data):
        end = min(len(data), at + SLICE_BYTES)
        while end < len(data) and not NOT_LETTERS[data[end]]:
            end += 1
        terms, _, counts, _ = count_slice(data[at:end], np.array([0, end - at]), groups)
        for term, count in zip(terms.to_pylist(), counts.tolist(), strict=True):
            total[term] = total.get(term, 0) + count
        at = end
    yield pa.array(list(total), pa.string()), np.full(len(total), groups[0]), np.array(list(total.values()), np.int64), np.ones(len(total), np.int64)


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(ONE * (counts + 1) / total)`` by long division, exact for totals below 9e15."""
    whole, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digit
    return 1 + whole


def audit_sources(docs: DataFrame, least_docs: int = 3, top_terms: int = 200, text: str = "text", lang: str = "lang",
                  source: str = "source") -> DataFrame:
    """Compare the word use of every source with the other sources and the whole of its language.

    A term is a run of letters, with A-Z in lower case.  Each language keeps the V terms found in
    at least ``least_docs`` of its documents.  The share of a term in a group with N occurrences
    of kept terms is ``p = 1 + floor(ONE * (count + 1) / (N + V))``, and a share p diverges from q
    by ``floor((p - q)^2 / q)``.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has each other source of the
    language with the divergences from it summed over all kept terms.  Part ``term`` has the
    ``top_terms`` terms that the source uses more than its language does.  Ranks go by falling
    value, then by item.  Null texts, languages and sources count as empty; repeated rows count
    each.  Sources without terms take part with V equal shares.  An empty table gives no rows.

    The result has a row for every two sources of a language, and tasks hold a table of that
    size, so it suits up to some thousands of sources a language.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "audit")
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    parts = named.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        _count_terms, "lang string, source string, term string, held long, docs long")
    by_source = parts.groupBy("lang", "term", "source").agg(F.sum("held").alias("held"), F.sum("docs").alias("docs"))
    by_source.groupBy("lang", "term").agg(
        F.sum("held").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "held")).alias("sources")).where(
        F.col("docs") >= least_docs).drop("docs").write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")

    in_lang = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_held"))
    each = kept.select("lang", "term", "total", F.inline("sources"))
    in_source = each.groupBy("lang", "source").agg(F.sum("held").alias("source_held"))
    # One row per source of a language: the square of their number is in the result.
    named.select("lang", "source").distinct().join(in_lang, "lang", "left").join(in_source, ["lang", "source"], "left").na.fill(
        0, ["terms", "lang_held", "source_held"]).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    share = "1 + (cast({} as decimal(38, 0)) * ({} + 1)) div ({} + terms)"
    value = F.expr("(p - q) * (p - q) div q")
    terms = (each.join(bounded_broadcast(groups), ["lang", "source"])
             .withColumns({"p": F.expr(share.format(ONE, "held", "source_held")), "q": F.expr(share.format(ONE, "total", "lang_held"))})
             .where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value")))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").where("source <> item")
             .join(_divergences(kept, groups), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value")))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return terms.withColumn("rank", place).where(f"rank <= {top_terms}").unionByName(pairs.withColumn("rank", place))


def _divergences(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergences of each two sources of a language, summed over all kept terms.

    Tasks add up a table of sources by sources, so no row per term and pair is ever made.
    """
    about: dict[str, tuple[dict[str, int], np.ndarray]] = {}
    for row in groups.orderBy("lang", "source").collect():
        places, totals = about.get(row.lang, ({}, np.zeros(0, np.int64)))
        places[row.source] = len(places)
        about[row.lang] = places, np.append(totals, row.source_held + row.terms)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for name in set(langs):
                places, totals = about[name]
                some = batch.column(1).filter(pa.array(langs == name))
                table = sums.setdefault(name, np.zeros((len(totals), len(totals)), np.int64))
                rows = np.repeat(np.arange(len(some)), some.value_lengths().to_numpy(zero_copy_only=False))
                columns = np.array([places[s] for s in some.flatten().field(0).to_pylist()], np.int64)
                held = some.flatten().field(1).to_numpy(zero_copy_only=False)
                # Blocks of terms of about a million shares.
                step = max(1, (1 << 20) // len(totals))
                for at in range(0, len(some), step):
                    low, high = np.searchsorted(rows, [at, at + step])
                    counts = np.zeros((min(step, len(some) - at), len(totals)), np.int64)
                    counts[rows[low:high] - at, columns[low:high]] = held[low:high]
                    share = shares(counts, totals)
                    for i in range(len(totals)):
                        table[i] += ((share[:, i:i + 1] - share) ** 2 // share).sum(axis=0)
        for name, table in sums.items():
            names = list(about[name][0])
            for i, row in enumerate(table):
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(row)), pa.array([names[i]] * len(row)), pa.array(names), pa.array(row)],
                                                 ["lang", "source", "item", "value"])

    return kept.select("lang", "sources").mapInArrow(add, "lang string, source string, item string, value long").groupBy(
        "lang", "source", "item").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
