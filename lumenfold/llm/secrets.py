"""Credentials in texts: clear ones by their form, weak ones by the parts found around them.

Three kinds are reported by their form alone: ``assign`` (a value assigned to a name such as
``password``), ``access`` (a cloud access identifier) and ``hex`` (a long hexadecimal string).
Two kinds are too common to report by themselves: ``key``, a bare 40-character string, and
``endpoint``, an address. They are interval-joined with the access identifiers of the same text:
a key counts when an identifier lies within ``SCOPE_CHARS`` of it, an endpoint when both an
identifier and a key or assigned secret do.

Every part of a credential lies in one text, so the join runs on arrays within the row and
nothing is shuffled. Positions count code points; ends are exclusive. Null text counts as empty
and holds no secrets. Rows are independent of each other; other columns are passed on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.tables import read_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE_CHARS = 6
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
KEY = "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])"
ENDPOINT = r"""[a-z][a-z0-9+]*://[^\x20\x09-\x0D"'<>]+"""
SCOPE_CHARS = 500
# The order of kinds that start at the same place.
KINDS = ["assign", "access", "hex", "key", "endpoint"]
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: str, min_value: int = 0) -> Column:
    """Spans of all matches of ``pattern``, leftmost first and without overlaps.

    Places follow from the lengths of the matches and of the text between them. With
    ``min_value``, matches whose second group is shorter are left out afterwards.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if min_value else found
    lengths = F.arrays_zip(
        F.transform(found, F.char_length).alias("match"),
        F.transform(F.slice(between, 1, F.size(found)), F.char_length).alias("gap"),
        F.transform(value, F.char_length).alias("value"),
    )

    def place(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (start + x["match"]).alias("end"))
        spans = F.when(x["value"] >= min_value, F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct((start + x["match"]).alias("at"), spans.alias("spans"))

    none = F.array().cast(_SPANS)
    placed = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), none.alias("spans")), place)["spans"]
    return F.when(F.regexp_like(text, F.lit(pattern)), placed).otherwise(none)


def _near(span: Column, others: str) -> Column:
    """Whether one of ``others`` lies within the scope around ``span``."""
    return F.exists(
        others, lambda o: (o["start"] < span["end"] + SCOPE_CHARS) & (o["end"] > span["start"] - SCOPE_CHARS)
    )


def find(docs: DataFrame) -> DataFrame:
    """``docs`` with arrays of spans: assign, access, hex, and the linked key and endpoint.

    These replace columns of the same names.
    """
    text = F.coalesce("text", F.lit(""))
    clear = docs.withColumns(
        {
            "assign": _spans(text, ASSIGN, "assign", MIN_VALUE_CHARS),
            "access": F.when(F.contains(text, F.lit("AKIA")), _spans(text, ACCESS, "access")).otherwise(
                F.array().cast(_SPANS)
            ),
            "hex": _spans(text, HEX, "hex"),
        }
    )
    identified = F.size("access") > 0
    weak = lambda pattern, kind: F.when(identified, _spans(text, pattern, kind)).otherwise(F.array().cast(_SPANS))
    keys = clear.withColumn("key", F.filter(weak(KEY, "key"), lambda s: _near(s, "access")))
    return keys.withColumn(
        "endpoint",
        F.filter(
            weak(ENDPOINT, "endpoint"), lambda s: _near(s, "access") & (_near(s, "key") | _near(s, "assign"))
        ),
    )


def ordered(*kinds: str) -> Column:
    """The spans of several kinds in one array, by place and then kind."""
    return F.sort_array(F.concat(*kinds))


def describe(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``."""

    def replace(done: Column, s: Column) -> Column:
        part = F.when(
            s["start"] >= done["at"],
            F.concat(done["text"], F.substr(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark)),
        ).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), part.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    finish = lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, replace, finish)).otherwise(text)


def report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the clear kinds, their digest, and all spans."""
    found = find(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(describe(ordered(*KINDS[:3])).cast("binary"), 256).alias("base_sha256"),
        describe(ordered(*KINDS)).alias("spans"),
    )
