"""Secrets in texts: fixed patterns and high-entropy strings.

Patterns give the spans of assignments, access keys and long hexadecimal
strings.  Other candidate strings are measured by the Shannon entropy of a
window that slides over them; the counts behind it change by one character
in and one out.  Stretches on the allow-list are cut out first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsight.llm.tables import read

ASSIGNMENT = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
#: kind, pattern, group whose length counts, least length
PATTERNS = (("assign", ASSIGNMENT, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]{24,}", 0, 24))
WINDOW = 20
#: kind, candidate strings, least bits per character of a window, and the same for strings like MIXED
CLASSES = (("entropy_hex", "[0-9A-Fa-f]{20,}", 3.0, 3.0), ("entropy_base64", "[A-Za-z0-9+/]{20,}={0,2}", 3.9, 3.5),
           ("entropy_urlsafe", "(?<![A-Za-z0-9_-])(?=[A-Za-z0-9]*[_-])[A-Za-z0-9_-]{20,}", 3.9, 3.5))
#: digits among letters of both cases, or letters between digits: usual in keys, rare in names and paths
MIXED = "^(?=.*[G-Zg-z])(?:(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])|.*[0-9][A-Za-z]+[0-9])"
#: strings that look random but are none's secret: numbers, alphabets, documented sample keys
ALLOWED = (r"^[0-9]+$", r"(?i)0123456789|abcdefghijkl(?:mnop(?:qrst(?:uvwxyz)?)?)?",
           r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY|AKIA[A-Z0-9]{9}EXAMPLE|EXAMPLE")
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=-_"
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as structs of start,
    end (code points) and the text of ``group``: the gaps between matches and
    the matches themselves, laid end to end, give the places."""
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    start = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out"))

    def place(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(x["hit"].isNull(), state["out"])
                        .otherwise(F.concat(state["out"], F.array(span))).alias("out"))

    return F.aggregate(found, start, place, lambda state: state["out"])


def random_stretch(value: Column, least: Column, width: int = WINDOW) -> Column:
    """Where windows of ``width`` characters reach ``least`` bits per
    character: a struct of start and end in ``value``; null where none does."""
    weight = lambda n: F.when(n > 0, n * F.log2(n)).otherwise(F.lit(0.0))
    start = F.struct(F.array_repeat(F.lit(0), len(SYMBOLS)).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(None).cast("int").alias("start"), F.lit(None).cast("int").alias("end"))

    def slide(state: Column, i: Column, symbols: Column) -> Column:
        enters = F.get(symbols, i)
        leaves = F.when(i >= width, F.get(symbols, i - width)).otherwise(F.lit(0))
        counts = F.transform(state["counts"], lambda n, k: n + (k + 1 == enters).cast("int")
                             - (k + 1 == leaves).cast("int"))
        more, less = F.get(state["counts"], enters - 1), F.get(state["counts"], leaves - 1)
        change = (F.when(enters == leaves, F.lit(0.0))
                  .otherwise(weight(more + 1) - weight(more)
                             + F.when(leaves > 0, weight(less - 1) - weight(less)).otherwise(F.lit(0.0))))
        total = state["sum"] + change
        high = (i + 1 >= width) & (F.log2(F.lit(float(width))) - total / width >= least)
        return F.struct(counts.alias("counts"), total.alias("sum"),
                        F.when(high, F.coalesce(state["start"], i + 1 - width)).otherwise(state["start"]).alias("start"),
                        F.when(high, i + 1).otherwise(state["end"]).alias("end"))

    def measure(symbols: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(0), F.size(symbols) - 1), start, lambda state, i: slide(state, i, symbols),
                           lambda state: F.struct(state["start"].alias("start"), state["end"].alias("end")))

    # inside a function of it, the array is made once and not again at every step
    numbers = F.transform(F.split(value, ""), lambda letter: F.instr(F.lit(SYMBOLS), letter))
    return F.get(F.transform(F.array(numbers), measure), F.lit(0))


def without(found: Column, harmless: str) -> Column:
    """What ``harmless`` leaves of each match in ``found``, as matches of their own."""
    def rest(m: Column, known: Column) -> Column:
        between = F.arrays_zip(F.concat(F.array(F.lit(0)), known["end"]).alias("start"),
                               F.concat(known["start"], F.array(F.length(m["value"]))).alias("end"))
        return F.transform(between, lambda b: F.struct(
            (m["start"] + b["start"]).alias("start"), (m["start"] + b["end"]).alias("end"),
            F.substring(m["value"], b["start"] + 1, b["end"] - b["start"]).alias("value")))

    return F.flatten(F.transform(found, lambda m: F.when(m["value"].rlike(harmless), rest(m, matches(m["value"], harmless)))
                                 .otherwise(F.array(m))))


def _span(start: Column, end: Column, rank: int, kind: str) -> Column:
    return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))


def pattern_spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters."""
    long = F.filter(matches(text, pattern, group), lambda m: F.length(m["value"]) >= least)
    return F.transform(long, lambda m: _span(m["start"], m["end"], rank, kind))


def random_spans(text: Column, rank: int, kind: str, pattern: str, least: float, least_mixed: float,
                 allowed: Sequence[str]) -> Column:
    """High-entropy stretches of the strings that match ``pattern``, less what matches any of ``allowed``."""
    found = matches(text, pattern)
    if allowed:
        found = F.filter(without(found, "|".join(f"(?:{a})" for a in allowed)), lambda m: F.length(m["value"]) >= WINDOW)
    limited = F.transform(found, lambda m: F.struct(
        m["start"].alias("at"), m["value"].alias("value"),
        F.when(m["value"].rlike(MIXED), F.lit(least_mixed)).otherwise(F.lit(least)).alias("least")))
    measured = F.transform(limited, lambda m: F.struct(m["at"].alias("at"), random_stretch(m["value"], m["least"]).alias("high")))
    return F.transform(F.filter(measured, lambda m: m["high"]["start"].isNotNull()),
                       lambda m: _span(m["at"] + m["high"]["start"], m["at"] + m["high"]["end"], rank, kind))


def secret_spans(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """All spans in ``text`` by start and then kind: structs of start, rank
    (place of the kind in PATTERNS and then CLASSES), end and kind, in code
    points with the end exclusive.  Null and empty texts have none."""
    none = F.array().cast(SPAN)
    parts = [(p, pattern_spans(text, i, k, p, group, least)) for i, (k, p, group, least) in enumerate(PATTERNS)]
    parts += [(p, random_spans(text, i, k, p, *least, allowed))
              for i, (k, p, *least) in enumerate(CLASSES, len(PATTERNS))]
    return F.sort_array(F.concat(*(F.when(text.rlike(p), spans).otherwise(none) for p, spans in parts)))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``secret_spans``; a column of that name is replaced."""
    return docs.withColumn("secret_spans", secret_spans(F.coalesce(F.col(text_col), F.lit(""))))


def redacted(text: Column, spans: Column, mask: str = "[REMOVED]") -> Column:
    """``text`` with every stretch that spans cover replaced by ``mask``."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def cut(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.when(s["start"] >= state["at"], F.concat(state["out"], before, F.lit(mask)))
                        .otherwise(state["out"]).alias("out"), F.greatest(state["at"], s["end"]).alias("at"))

    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, cut, rest))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The spans of secrets in every document, with counts by kind."""
    found = find_secrets(read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secret_spans")
    base = F.filter("secret_spans", lambda s: s["rank"] < len(PATTERNS))

    def count(kind: str) -> Column:
        return F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count(kind) for kind, *_ in PATTERNS), F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("secret_spans")).alias("spans"))
