"""Find personal data by fixed forms, then by the company that known identifiers keep.

Emails, IP addresses, cards and phone numbers are found by their form. They are the seeds
of a graph between patterns (the word before an identifier and what kind of characters it
has) and instances (the identifiers). Confidence flows from seeds to the patterns around
them and on to other instances of those patterns, for a few rounds. Patterns that hold
almost only trusted instances then reveal identifiers of unknown form.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.common import stored


@dataclass(frozen=True)
class Form:
    """`needs` is a cheap test a text must pass; `holds` decides about a match m."""

    kind: str
    needs: str
    pattern: str
    holds: str = "true"


# Possessive runs and starts at the edge of a run keep matching linear in the text; \G lets
# a match begin right after the one before it.
FORMS = [
    Form(
        "email",
        "contains(text, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Form(
        "ip",
        r"text RLIKE '[0-9]\\.[0-9]'",
        r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
        r"NOT exists(split(m, '\\.'), p -> coalesce(try_cast(p AS DECIMAL(38,0)), 256) > 255)",
    ),
    Form(
        "card",
        "text RLIKE '[0-9](?:[ -]?[0-9]){12}'",
        r"[0-9](?:[\x20-]?[0-9])++",
        "length(translate(m, ' -', '')) BETWEEN 13 AND 19 AND luhn_check(translate(m, ' -', ''))",
    ),
    Form(
        "phone",
        "contains(text, '+')",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "length(translate(m, '+ ().-', '')) BETWEEN 9 AND 15",
    ),
]
# Any other run of at least six digits, which may be an identifier of unknown form.
OTHER = Form(
    "id",
    "text RLIKE '[0-9]'",
    r"[0-9](?:[\x20.()/-]{0,2}[0-9])++",
    "length(regexp_replace(m, '[^0-9]', '')) >= 6",
)
SPAN = "STRUCT<kind:STRING,start:INT,end:INT,value:STRING,left:STRING>"


# The last word of a gap, with signs like the colon in "id:". Possessive, so long gaps stay linear.
LAST_WORD = r"(?<![\p{L}\p{N}_:=#])([\p{L}\p{N}_:=#]++)[^\p{L}\p{N}_]*+$"
FAR = 2**31 - 1


def literal(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\") + "'"


def named(value: str, name: str, expression: str) -> str:
    """SQL for `expression`, in which `name` stands for `value`, computed once."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def running(values: str, combine: str) -> str:
    """SQL array of the totals up to each element, `combine` being a function of x and y.

    Each step combines twice as far, so long arrays take few passes instead of one per element.
    """
    return f"""aggregate(sequence(0, 30), {values}, (s, k) -> if(shiftleft(1, k) >= size(s), s,
        concat(slice(s, 1, shiftleft(1, k)), zip_with(
            slice(s, shiftleft(1, k) + 1, size(s) - shiftleft(1, k)), slice(s, 1, size(s) - shiftleft(1, k)),
            (x, y) -> {combine}))))"""


def before(totals: str, first: int) -> str:
    """SQL array of the totals up to the element before each."""
    return f"slice(concat(array({first}), {totals}), 1, size({totals}))"


def spans_sql(form: Form) -> str:
    """An SQL array of a form's matches in `text`, with places in code points.

    The texts between matches and the matches themselves alternate, so their lengths add
    up to the places.
    """
    pattern = literal(form.pattern)
    lengths = "zip_with(gaps, found, (gap, m) -> coalesce(length(gap), 0) + coalesce(length(m), 0))"
    span = f"""cast(struct('{form.kind}' AS kind, x.end - length(x.m) AS start, x.end AS end, x.m AS value,
        lower(regexp_extract(x.gap, {literal(LAST_WORD)}, 1)) AS left) AS {SPAN})"""
    matches = "zip_with(arrays_zip(gaps, found), ends, (x, end) -> struct(x.gaps AS gap, x.found AS m, end AS end))"
    kept = f"filter({matches}, x -> x.m IS NOT NULL AND {named('x.m', 'm', form.holds)})"
    placed = named(running(lengths, "x + y"), "ends", f"transform({kept}, x -> {span})")
    found = named(f"regexp_extract_all(text, {pattern}, 0)", "found", placed)
    return f"""CASE WHEN {form.needs} THEN {named(f"split(text, {pattern}, -1)", "gaps", found)}
        ELSE cast(array() AS ARRAY<{SPAN}>) END"""


def apart_sql() -> str:
    """An SQL array of those spans in `others` that overlap none in `base`."""
    spans = """array_sort(concat(
        transform(base, b -> struct(b.start AS start, 0 AS other, b.end AS end, b AS span)),
        transform(others, o -> struct(o.start AS start, 1 AS other, o.end AS end, o AS span))))"""
    reach = running("transform(spans, s -> if(s.other = 0, s.end, 0))", "greatest(x, y)")
    following = running(f"reverse(transform(spans, s -> if(s.other = 0, s.start, {FAR})))", "least(x, y)")
    free = "s.s.other = 1 AND s.reached <= s.s.start AND s.next >= s.s.end"
    # The element itself is no base span where `other` is 1, so totals may include it.
    joined = "zip_with(zip_with(spans, reach, (s, r) -> struct(s AS s, r AS reached)), next, (s, n) -> struct(s.s AS s, s.reached AS reached, n AS next))"
    kept = f"transform(filter({joined}, s -> {free}), s -> s.s.span)"
    return named(spans, "spans", named(reach, "reach", named(f"reverse({following})", "next", kept)))


def find_personal_data(
    docs: DataFrame, rounds: int = 3, confidence: float = 0.9, support: int = 5
) -> DataFrame:
    """doc_id, a hash of the text, `base` (matches of the fixed forms) and `more` (what patterns revealed).

    The last two are arrays of kind, start, end (exclusive, in code points), value and the word to
    the left; `base` is in the order of the forms, then of the text. A pattern reveals
    identifiers once it holds at least `support` different seeds and its confidence reaches
    `confidence`. Null and empty texts have no spans, and long ones take time in proportion. Rows that repeat stay apart. Other
    columns are ignored.
    """
    base = ", ".join(spans_sql(form) for form in FORMS)
    scanned = stored(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.expr(f"concat({base})").alias("base"),
            F.expr(spans_sql(OTHER)).alias("others"),
        )
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "text_hash",
            "base",
            F.expr(apart_sql()).alias("others"),
        )
    )
    digits = F.length(F.regexp_replace("value", "[^0-9]", "")).cast("string")
    found = (
        scanned.select("row", F.explode(F.concat("base", "others")).alias("span"))
        .select("row", "span", "span.*")
        .where("left != ''")
        .withColumn("pattern", F.concat_ws("|", "left", F.when(F.col("kind") == "email", "@").otherwise(digits)))
    )
    links = stored(
        found.groupBy("pattern", "value").agg(F.max((F.col("kind") != "id").cast("double")).alias("seed"))
    )
    trust = links.groupBy("value").agg(F.max("seed").alias("trust"))
    patterns = None
    for _ in range(rounds):
        patterns = stored(
            links.join(trust, "value")
            .groupBy("pattern")
            .agg(
                # One doubtful instance is added, so that few instances never suffice.
                (F.sum("trust") / (F.count("*") + 1)).alias("confidence"),
                F.sum("seed").alias("seeds"),
            )
        )
        trust = (
            links.join(patterns, "pattern")
            .groupBy("value")
            .agg(F.greatest(F.max("seed"), F.avg("confidence")).alias("trust"))
        )
    trusted = patterns.where((F.col("confidence") >= confidence) & (F.col("seeds") >= support))
    revealed = (
        found.where("kind = 'id'")
        .join(trusted, "pattern")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list("span")).alias("more"))
    )
    return scanned.join(revealed, "row", "left").select(
        "doc_id", "text_hash", "base", F.coalesce("more", F.expr(f"cast(array() AS ARRAY<{SPAN}>)")).alias("more")
    )


def redacted_sql(text: str, spans: str, chunk: int = 1024) -> str:
    """SQL for `text` with its sorted spans replaced by their kinds.

    The text is cut into chunks first, as finding a place in a text takes a walk up to it.
    """

    def part(start: str, end: str) -> str:
        chunks = f"slice(chunks, {start} DIV {chunk} + 1, {end} DIV {chunk} - {start} DIV {chunk} + 1)"
        return f"substring(array_join({chunks}, ''), cast({start} % {chunk} AS INT) + 1, {end} - {start})"

    reach = running(f"transform({spans}, x -> x.end)", "greatest(x, y)")
    pieces = f"""zip_with({spans}, {before("reach", 0)}, (x, done) -> if(x.start < done, '',
        concat({part("done", "x.start")}, '[', x.kind, ']')))"""
    whole = f"concat(array_join({pieces}, ''), {part('element_at(reach, -1)', f'length({text})')})"
    cut = f"regexp_extract_all({text}, '(?s).{{1,{chunk}}}', 0)"
    return named(cut, "chunks", named(reach, "reach", whole))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with every span replaced by its kind in brackets; other texts stay as they are.

    Spans that overlap become one. Rows find their spans by id and text, so different texts
    may share an id.
    """
    places = F.transform(
        F.concat("base", "more"),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    spans = (
        find_personal_data(docs)
        .select(F.col("doc_id").alias("key"), "text_hash", F.array_sort(places).alias("spans"))
        .where(F.size("spans") > 0)
        .dropDuplicates(["key", "text_hash"])
    )
    redacted = redacted_sql("d.text", "s.spans")
    same = F.col("d.doc_id").eqNullSafe(F.col("s.key")) & (F.xxhash64("d.text") == F.col("s.text_hash"))
    text = F.when(F.col("s.spans").isNull(), F.col("d.text")).otherwise(
        F.expr(redacted)
    )
    return (
        docs.alias("d")
        .join(spans.alias("s"), same, "left")
        .select(*(text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns))
    )
