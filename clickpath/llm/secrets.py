"""Find credentials in whole texts.

Three patterns find what looks like a credential by its form.  Two Markov models
of neighbouring characters, one of credential values and one of ordinary identifiers,
find further random-looking strings by their log-likelihood ratio.  The models
learn from strings that the patterns label in a bounded sample of documents.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.stored import beside_other_columns
from clickpath.sources.tables import read_table

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Kinds in their order at equal starts.
KINDS = ("assign", "access", "hex", "random")
LEAST_VALUE = 6

#: Stands in for every character of a found credential while the rest of a text is searched; no character of any language.
BLANK = "\ufdd0"
#: Strings that the character models judge, unless they touch a credential; they must hold a letter and a digit.
CANDIDATE = rf"(?<![A-Za-z0-9+/_{BLANK}-])[A-Za-z0-9+/_-]{{20,}}+(?!{BLANK})"
#: Identifiers that are random by design but open to all.
UUID = r"(?<![A-Za-z0-9])[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![A-Za-z0-9])"
#: Ordinary identifiers join whole words and numbers by separators: names, paths, dates.
_PART = r"(?:[A-Za-z]+[0-9]{0,2}|[0-9]+[a-z]{0,2})"
ORDINARY = rf"(?<![A-Za-z0-9+/_.=-])/?{_PART}(?:[-_/]{_PART})*+(?![A-Za-z0-9+/_=-])"
#: Ordinary identifiers that every model learns from, since a corpus may hold few with digits.
ORDINARY_SAMPLES = (
    "/2023/11/28/annual-report-2023-summary", "2021-06-17", "2019/04/30", "20220915", "978-0-262-03384-8", "555-0142",
    "data/raw/2022/q3/orders_export_v3", "src/main/java/com/example/app2/Http2Client", "release-10-4-1", "build_1287",
    "user_guide_v12_final", "IMG_20180722_164530", "/api/v1/customers/10482/orders", "chapter-07-section-3", "utf8_general_ci",
    "/images/2020/banner-1920x1080", "ISO-8859-1", "RFC-2616", "model_checkpoint_step_25000", "page2", "log4j-core-2", "x86_64-linux-gnu",
    "readFileFromPath", "HttpServerRequestHandler", "setMaxConnectionsPerHost4", "isValidEmailAddress", "JsonParserFactory2Test", "onButtonClickEvent",
    "parseDateAndTimeZone", "DefaultUserListController", "maxRetryCount3", "updateIndexByKey",
    "DEFAULT_BUFFER_SIZE_64", "HTTP_STATUS_NOT_FOUND", "MIN_POOL_WORKERS_1", "LOG_LEVEL_WARNING",
    "backup_2017_12_31", "sha256sum", "ticket-90317", "room101", "/docs/3/library/functions", "windows-1252", "version_6_5_0",
)
#: Documents each model learns from at most.
SAMPLE_DOCS = 2_000
#: Mean log-likelihood ratio per pair of characters from which a string counts as random.
LEAST_RATIO = 2.5
BACKING = 5.0
#: Share of random strings that may use all 64 characters of base64, whatever alphabets the samples use.
ANY_ALPHABET = 0.5
#: Characters from "+" to "z" have codes from 43 to 122.
FIRST, SPAN = 43, 80
#: Matches are placed in blocks of this many, so that a text with very many takes little longer per match.
BLOCK = 512


def _length(text: Column) -> Column:
    return F.char_length(text)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """The array ``items`` as an array of arrays of ``BLOCK`` items."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
    return F.transform(starts, lambda start: F.slice(items, start, F.lit(BLOCK)))


def _matches(text: Column, pattern: str) -> Column:
    """Array of (gap, match): every match and the text between it and the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _with(found, lambda all_: F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(all_)).alias("gap"), all_.alias("match")))


def _spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Array of (start, end, kind, order) of the pattern's matches, in code points.

    The text between matches gives their places.  ``keep`` chooses among matches.
    """
    order = KINDS.index(kind)
    spans_type = "array<struct<start:int,end:int,kind_order:int,match:string>>"
    nothing = F.expr(f"cast(array() as {spans_type})")

    def place(seen: Column, pair: Column) -> Column:
        start = seen["at"] + _length(pair["gap"])
        end = start + _length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(order).alias("kind_order"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    def place_block(seen: Column, block: Column) -> Column:
        placed = F.aggregate(block, F.struct(seen["at"].alias("at"), nothing.alias("spans")), place)
        return _with(placed, lambda p: F.struct(p["at"].alias("at"), F.concat(seen["blocks"], F.array(p["spans"])).alias("blocks")))

    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{spans_type}>)").alias("blocks"))
    spans = _with(_matches(text, pattern), lambda pairs: F.aggregate(_blocks(pairs), start, place_block, lambda seen: F.flatten(seen["blocks"])))
    if keep is not None:
        spans = F.filter(spans, lambda span: keep(span["match"]))
    return F.when(text.rlike(pattern), spans).otherwise(nothing)


def _blanked(text: Column, pattern: str, keep=None) -> Column:
    """``text`` with every character of the pattern's matches replaced by ``BLANK``."""
    blank = lambda match: F.repeat(F.lit(BLANK), _length(match))
    fill = blank if keep is None else lambda match: F.when(keep(match), blank(match)).otherwise(match)

    def replaced(text: Column) -> Column:
        pieces = F.transform(_matches(text, pattern), lambda pair: F.concat(pair["gap"], fill(pair["match"])))
        rest = F.element_at(F.split(text, pattern, -1), -1)
        return F.when(text.rlike(pattern), F.concat(F.array_join(pieces, ""), rest)).otherwise(text)

    return _with(text, replaced)


def _value(match: Column) -> Column:
    return F.regexp_extract(match, ASSIGN, 2)


def _long_enough(match: Column) -> Column:
    return _length(_value(match)) >= LEAST_VALUE


def pattern_spans(text: Column) -> dict[str, Column]:
    """Spans of each pattern, leftmost first and without overlaps within a kind."""
    return {
        "assign": _spans(text, ASSIGN, "assign", _long_enough),
        "access": _spans(text, ACCESS, "access"),
        "hex": _spans(text, HEX, "hex"),
    }


def _pair_counts(strings: DataFrame) -> dict[int, int]:
    """How often each pair of neighbouring characters occurs in ``strings.value``."""
    code = lambda at: F.ascii(F.substring("value", at, F.lit(1))) - FIRST
    pairs = (
        strings.filter(F.length("value") > 1)
        .select("value", F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("at"))
        .select((code(F.col("at")) * SPAN + code(F.col("at") + 1)).alias("pair"))
    )
    return {row["pair"]: row["count"] for row in pairs.groupBy("pair").count().collect()}


def _chances(counts: dict[int, int]) -> list[float]:
    """Probability of the second character given the first.

    Each first character also gets ``BACKING`` pairs spread as second characters are overall, so
    characters that a model hardly knows are unlikely after any other.
    """
    firsts = [sum(counts.get(a * SPAN + b, 0) for b in range(SPAN)) for a in range(SPAN)]
    seconds = [sum(counts.get(a * SPAN + b, 0) for a in range(SPAN)) + 0.5 for b in range(SPAN)]
    overall = [n / sum(seconds) for n in seconds]
    return [(counts.get(a * SPAN + b, 0) + BACKING * overall[b]) / (firsts[a] + BACKING) for a in range(SPAN) for b in range(SPAN)]


def train_ratios(documents: DataFrame, sample_docs: int = SAMPLE_DOCS) -> list[float]:
    """Log-likelihood ratio, random string against ordinary identifier, of each pair of characters.

    Learns from at most ``sample_docs`` documents with credentials and as many of
    any kind, those first by a hash of their id.  Credential values are the
    examples of random strings; words, names, paths and dates, also those of
    ``ORDINARY_SAMPLES``, are ordinary.  Without
    any credential to learn from, every ratio is 0 and no string counts as random.
    """
    text = F.coalesce("text", F.lit(""))
    first = lambda rows: rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    secret = documents.select("doc_id", text.alias("text")).filter(text.rlike(f"{ACCESS}|{HEX}|(?i:api_?key|token|secret|passw)"))
    values = F.concat(
        F.filter(F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)), lambda v: _length(v) >= 16),
        F.regexp_extract_all("text", F.lit(f"({ACCESS}|{HEX})"), F.lit(1)),
    )
    found = secret.select("doc_id", values.alias("values")).filter(F.size("values") > 0)
    random = first(found).select(F.explode("values").alias("value"))
    words = F.concat(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0)), F.array(*map(F.lit, ORDINARY_SAMPLES)))
    chosen = first(documents.select("doc_id")).distinct()
    ordinary = documents.join(chosen, "doc_id", "left_semi").select(F.explode(words).alias("value"))
    random_counts = _pair_counts(random.select(F.translate("value", ".", "/").alias("value")))
    if not random_counts:
        return [0.0] * (SPAN * SPAN)
    as_random = (ANY_ALPHABET / 64 + (1 - ANY_ALPHABET) * chance for chance in _chances(random_counts))
    return [log(a / b) for a, b in zip(as_random, _chances(_pair_counts(ordinary)), strict=True)]


def _mean_ratio(string: Column, ratios: Column) -> Column:
    def add(seen: Column, character: Column) -> Column:
        code = F.ascii(character) - FIRST
        ratio = F.when(seen["before"] >= 0, F.get(ratios, seen["before"] * SPAN + code))
        return F.struct(code.alias("before"), (seen["total"] + F.coalesce(ratio, F.lit(0.0))).alias("total"))

    characters = F.filter(F.split(string, ""), lambda character: character != "")
    start = F.struct(F.lit(-1).alias("before"), F.lit(0.0).alias("total"))
    return F.aggregate(characters, start, add, lambda seen: seen["total"]) / (_length(string) - 1)


def scan(documents: DataFrame, ratios: list[float] | None = None) -> DataFrame:
    """``documents`` with ``base_spans`` and ``spans``: arrays of (start, end, kind_order, match).

    Offsets count code points, ends are exclusive, arrays are in order of start
    and kind.  ``spans`` adds random-looking strings that no pattern span touches;
    UUIDs aren't among them.
    A null text counts as empty and has none.  Other columns pass through.
    """
    ratios = train_ratios(documents) if ratios is None else ratios
    table = F.from_json(F.lit(json.dumps([round(r, 4) for r in ratios])), "array<double>")
    text = F.coalesce("text", F.lit(""))
    base = F.array_sort(F.concat(*pattern_spans(text).values()), _by_place)
    likely = lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]") & (_mean_ratio(match, table) >= LEAST_RATIO)
    rest = text
    for pattern, keep in ((ASSIGN, _long_enough), (ACCESS, None), (HEX, None), (UUID, None)):
        rest = _blanked(rest, pattern, keep)
    random = _with(rest, lambda t: _spans(t, CANDIDATE, "random", likely))
    return documents.withColumn("base_spans", base).withColumn("spans", F.array_sort(F.concat("base_spans", random), _by_place))


def _by_place(a: Column, b: Column) -> Column:
    return F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind_order"] - b["kind_order"])


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind_order"]), s["start"], s["end"])), ",")


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with every found string replaced by ``[SECRET]``; texts without any stay as they are.

    ``n_chars``, where present, is brought up to date.
    """
    return beside_other_columns(documents, ["doc_id", "text", "n_chars"], _redacted)


def _without(text: Column, spans: Column) -> Column:
    """``text`` with ``[SECRET]`` for every stretch of overlapping ``spans``, which are in order of start."""

    def cut(part: Column, base: Column):
        def step(done: Column, span: Column) -> Column:
            start, end = span["start"] - base, span["end"] - base
            gap = F.substring(part, done["at"] + 1, start - done["at"])
            apart = F.struct(end.alias("at"), F.concat(done["text"], gap, F.lit("[SECRET]")).alias("text"))
            return F.when(start >= done["at"], apart).otherwise(F.struct(F.greatest(done["at"], end).alias("at"), done["text"].alias("text")))

        return step

    def cut_block(done: Column, block: Column) -> Column:
        end = F.greatest(done["at"], F.array_max(F.transform(block, lambda span: span["end"])))
        part = F.substring(text, done["at"] + 1, end - done["at"])
        nothing = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
        clean = _with(part, lambda p: F.aggregate(block, nothing, cut(p, done["at"]), lambda d: d["text"]))
        return F.struct(end.alias("at"), F.concat(done["texts"], F.array(clean)).alias("texts"))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("texts"))
    finish = lambda done: F.concat(F.array_join(done["texts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.aggregate(_blocks(spans), start, cut_block, finish)


def _redacted(documents: DataFrame) -> DataFrame:
    found = scan(documents)
    merged = _without(F.col("text"), F.col("spans"))
    clean = found.withColumn("text", F.when(F.size("spans") > 0, merged).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text").cast(documents.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return clean


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the credentials found in each document."""
    found = scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind_order"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
