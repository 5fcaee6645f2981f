"""Find text that repeats anywhere in a collection, down to the exact unit.

A unit is a byte or a word. Text counts as repeated where a window of fixed length also
starts earlier: in a document with a smaller id, or earlier in the same document. Comparing
every window with every other would shuffle each text many times over, so each window is
represented by an anchor: the short gram in it with the least hash. Equal windows contain
equal anchors at the same place. All windows that share one anchor form its context.

* An anchor that occurs once can't be part of repeated text.
* Contexts with equal content repeat wholly, apart from the first.
* Only different contexts around the same anchor are left, the edges of repeated passages.
  The caller's exact method decides about their windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftbook.llm.common import stored, text_slices, utf8_texts

NO_ID = -(2**63)
MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd constant that spreads bits
PLACES = 22  # bits for a position within a stretch of text
STRETCH = 1 << (PLACES - 1)


def gram_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` units, built from runs of doubling length."""
    count = len(units) - length + 1
    total = np.zeros(count, np.uint64)
    block, size, offset = units, 1, 0
    while length:
        if length & 1:
            total = (total ^ (total >> np.uint64(31))) * MIX + block[offset : offset + count]
            offset += size
        length >>= 1
        if length:
            block = (block[:-size] ^ (block[:-size] >> np.uint64(29))) * MIX + block[size:]
            size *= 2
    total = (total ^ (total >> np.uint64(32))) * MIX
    return total ^ (total >> np.uint64(29))


def sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    size = 1
    while 2 * size <= span:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = span - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(units: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Hash, first window and last window of each anchor of a text."""
    found: list[tuple[np.ndarray, ...]] = []
    span = window - gram + 1
    place = np.uint64((1 << PLACES) - 1)
    for start in range(0, len(units) - window + 1, STRETCH):
        hashes = gram_hashes(units[start : start + STRETCH + window - 1], gram)
        keys = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
        chosen = (sliding_minimum(keys, span) & place).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], len(chosen)) - 1
        found.append((hashes[chosen[first]], first + start, last + start))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


# Of a text: how many units it has, a function for their hashes, and one for the text of a span.
Units = Callable[[bytes], tuple[int, Callable[[], np.ndarray], Callable[[int, int], bytes]]]


def occurrences(docs: DataFrame, units_of: Units, window: int, gram: int) -> DataFrame:
    """One row per anchor and place, with a hash of its context.

    What a batch of texts settles by itself is marked in `apart`, which also spreads these
    rows over tasks: positive for the copies of an earlier context, negative for contexts
    that lie between two others of their anchor. At most two rows per batch and anchor are
    left at 0, to be compared with other batches, however many documents share a line.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2048):
            ids, versions = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 2))
            columns: list[list[np.ndarray]] = [[] for _ in range(6)]
            for doc_id, text, version in zip(ids, utf8_texts(batch.column(1)), versions, strict=True):
                count, units, content = units_of(text)
                if count < window:
                    continue
                hashes, first, last = anchors(units(), window, gram)
                digest = xxhash.xxh3_64_intdigest
                ends = (last + window).tolist()
                contexts = [digest(content(a, b)) for a, b in zip(first.tolist(), ends, strict=True)]
                same = (np.full(len(hashes), value) for value in (doc_id, version))
                row = hashes, np.array(contexts, np.uint64), *same, first, last
                for held, values in zip(columns, row, strict=True):
                    held.append(values)
            if not columns[0]:
                continue
            held = [np.concatenate(column) for column in columns]
            order = np.lexsort((held[4], held[2], held[1], held[0]))
            anchor, context, doc, version, first, last = (x[order] for x in held)
            begins = np.ones(len(anchor), bool)
            begins[1:] = (anchor[1:] != anchor[:-1]) | (context[1:] != context[:-1])
            lead = np.maximum.accumulate(np.where(begins, np.arange(len(anchor)), 0))
            copy = (doc != doc[lead]) | (first != first[lead])
            opens = np.append(True, anchor[1:] != anchor[:-1])
            group = np.cumsum(opens) - 1
            foremost = context[opens][group]
            hindmost = context[np.append(opens[1:], True)][group]
            between = (context != foremost) & (context != hindmost)
            mixed = (doc.view(np.uint64) ^ first.view(np.uint64) << np.uint64(32)) * MIX
            spread = (mixed >> np.uint64(34)).astype(np.int32) + 1
            apart = np.where(copy, spread, np.where(between, -spread, 0))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor.view(np.int64)),
                    pa.array(context.view(np.int64)),
                    pa.array(doc),
                    pa.array(version),
                    pa.array(first.astype(np.int32)),
                    pa.array((last - first + window).astype(np.int32)),
                    pa.array(apart.astype(np.int32)),
                ],
                ["anchor", "context", "doc_id", "version", "start", "size", "apart"],
            )

    return docs.mapInArrow(
        scan,
        "anchor BIGINT, context BIGINT, doc_id BIGINT, version INT, start INT, size INT, apart INT",
    )


def repeated_contexts(found: DataFrame) -> DataFrame:
    """Places that surely repeat (`anchor` null) and those to be judged window by window."""
    among_equals = Window.partitionBy("anchor", "apart", "context").orderBy("doc_id", "start")
    around = Window.partitionBy("anchor", "apart")
    ranked = found.withColumn("place", F.rank().over(among_equals))
    judged = ranked.withColumn(
        "differs", F.min("context").over(around) != F.max("context").over(around)
    )
    repeats = (F.col("apart") > 0) | ((F.col("apart") == 0) & (F.col("place") > 1))
    return judged.where(repeats | (F.col("apart") < 0) | F.col("differs")).select(
        "doc_id", "version", "start", "size", F.when(~repeats, F.col("anchor")).alias("anchor")
    )


def covered(starts: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """Which of `count` units the spans cover."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + sizes, -1)
    return np.cumsum(change[:-1]) > 0


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Each text with the list of its spans, null if it has none."""
    listed = spans.groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("start", "size", "anchor")).alias("spans")
    )
    return texts.join(listed, ["doc_id", "version"], "left")


def remove_repeats(
    docs: DataFrame,
    units_of: Units,
    window: int,
    gram: int,
    judge: Callable[[DataFrame], DataFrame],
    summarise: Callable[[bytes, np.ndarray], tuple],
    summary_ddl: str,
) -> DataFrame:
    """Remove every unit that a repeated window covers; one summary row per document.

    `judge` gets anchor, doc_id, version, start and content of the contexts that differ and
    returns doc_id, version, start and size of the windows in them that also start earlier. `summarise`
    makes the result's columns from a text and the mask of its removed units. Null texts
    count as empty. Rows without a doc_id come before all others; rows that repeat a
    doc_id count as one document, so of a window at the same place in both neither goes.
    `version` is a hash of the text that keeps different texts with equal ids apart.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), "text", F.hash("text").alias("version"))
    repeats = stored(repeated_contexts(occurrences(texts, units_of, window, gram)))
    marked = with_spans(texts, repeats).select("doc_id", "version", "text", "spans")
    names = [part.split()[0] for part in summary_ddl.split(",")]
    summary_type = f"STRUCT<{summary_ddl.replace(' ', ':').replace(',:', ',')}>"

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Summaries of the texts that are settled; contexts to judge of the others."""
        for batch in text_slices(batches):
            rows: list[dict] = []
            for doc_id, version, text, spans in zip(
                batch.column(0).to_pylist(),
                batch.column(1).to_pylist(),
                utf8_texts(batch.column(2)),
                batch.column(3).to_pylist(),
                strict=True,
            ):
                count, _, content = units_of(text)
                spans = spans or []
                row = {"doc_id": doc_id, "version": version, "text": None, "summary": None, "open": None}
                unsettled = [s for s in spans if s["anchor"] is not None]
                sure = [s for s in spans if s["anchor"] is None]
                row["spans"] = [{"start": s["start"], "size": s["size"], "anchor": None} for s in sure]
                if unsettled:
                    row["text"] = text
                    row["open"] = [
                        {
                            "anchor": s["anchor"],
                            "start": s["start"],
                            "content": content(s["start"], s["start"] + s["size"]),
                        }
                        for s in unsettled
                    ]
                else:
                    starts, sizes = (
                        np.array([s[k] for s in sure], np.int64) for k in ("start", "size")
                    )
                    values = summarise(text, covered(starts, sizes, count))
                    row["summary"] = dict(zip(names, values, strict=True))
                    row["spans"] = None
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=first_schema)

    first_ddl = (
        f"doc_id BIGINT, version INT, text BINARY, spans ARRAY<STRUCT<start:INT,size:INT,anchor:BIGINT>>, "
        f"open ARRAY<STRUCT<anchor:BIGINT,start:INT,content:BINARY>>, summary {summary_type}"
    )
    first_schema = to_arrow_schema(StructType.fromDDL(first_ddl))
    last_schema = to_arrow_schema(StructType.fromDDL(f"doc_id BIGINT, {summary_ddl}"))
    halfway = stored(marked.mapInArrow(finish, first_ddl))
    contexts = halfway.where("open IS NOT NULL").select("doc_id", "version", F.inline("open"))
    earlier = judge(contexts).withColumn("anchor", F.lit(None).cast("bigint"))
    rest = halfway.where("open IS NOT NULL").select("doc_id", "version", "text", F.col("spans").alias("sure"))
    unsettled = with_spans(rest, earlier).select(
        "doc_id",
        "text",
        F.concat("sure", F.coalesce("spans", F.expr("slice(sure, 1, 0)"))).alias("spans"),
    )

    def finish_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for row in batch.to_pylist():
                count, _, _ = units_of(row["text"])
                starts, sizes = (
                    np.array([s[k] for s in row["spans"]], np.int64) for k in ("start", "size")
                )
                values = summarise(row["text"], covered(starts, sizes, count))
                rows.append({"doc_id": row["doc_id"]} | dict(zip(names, values, strict=True)))
            yield pa.RecordBatch.from_pylist(rows, schema=last_schema)

    settled = halfway.where("open IS NULL").select("doc_id", "summary.*")
    return settled.union(
        unsettled.mapInArrow(finish_rest, f"doc_id BIGINT, {summary_ddl}")
    ).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
