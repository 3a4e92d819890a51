"""Parsing of web server access log lines (combined log format with an optional duration).

A line is `IP IDENT USER [DD/Mon/YYYY:HH:MM:SS +HHMM] "REQUEST" STATUS SIZE "REFERER" "AGENT"`,
optionally followed by ` DURATION` in microseconds. Quoted fields escape `"` and `\\`
with a backslash. The whole line is matched by one regular expression in the JVM; its
groups are spliced into a separator-joined string by one regexp_replace and split,
so each line is scanned once instead of once per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_IPV4 = r"\d{1,3}(?:\.\d{1,3}){3}"
_IPV6 = r"[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?:" + _IPV4 + r")?"
# A quoted field, written as an unrolled loop so that long values do not recurse.
_QUOTED = r'"([^"\\]*+(?:\\[\s\S][^"\\]*+)*+)"'

LINE_PATTERN = (
    r"^(" + _IPV4 + "|" + _IPV6 + r") (\S+) (\S+) "
    r"\[(\d{2})/(" + "|".join(MONTHS) + r")/(\d{4}):(\d{2}):(\d{2}):([0-5]\d) ([+-])(\d{2})(\d{2})\] "
    + _QUOTED + r" (\d{3}) (\d+|-) " + _QUOTED + " " + _QUOTED + r"(?: (\d+))?(?![\s\S])"  # `$` would also match before a final line break
)

# Group numbers in LINE_PATTERN.
FIELDS = [
    "client_ip", "ident", "user", "day", "mon", "year", "hh", "mi", "ss",
    "off_sign", "off_h", "off_m", "request", "status", "size", "referer", "agent", "duration",
]
_SEP = "\u0000"
# Lines are matched after escaping the separator, so a separator inside a field can
# never split it: U+0001 becomes U+0001 U+0002 and U+0000 becomes U+0001 U+0003. Both
# characters stay non-blank and non-quote, so the escaped line matches the pattern
# exactly when the original does.
_ESC = [("\u0001", "\u0001\u0002"), ("\u0000", "\u0001\u0003")]


def _escape(line: Column) -> Column:
    for raw, esc in _ESC:
        line = F.replace(line, F.lit(raw), F.lit(esc))
    return line


def _unescape(value: Column) -> Column:
    for raw, esc in reversed(_ESC):
        value = F.replace(value, F.lit(esc), F.lit(raw))
    return value


def _groups(line: Column) -> Column:
    """array<string> of the pattern's groups (still escaped), or null when the line does
    not match."""
    template = _SEP.join(f"${i}" for i in range(1, len(FIELDS) + 1)) + _SEP
    spliced = F.regexp_replace(_escape(line), F.lit(LINE_PATTERN), F.lit(template))
    return F.when(F.contains(spliced, F.lit(_SEP)), F.split(spliced, F.lit(_SEP)))


def _unquote(value: Column) -> Column:
    """Undo backslash-quote and backslash-backslash (other escapes kept); '-' is null."""
    return F.when(value != "-", F.regexp_replace(value, r'\\(["\\])', "$1"))


def parse_fields(g: Column) -> Column:
    """struct of typed request fields from the array of pattern groups `g` (null when the
    line does not match); `valid` is false for lines that do not match the format or
    whose date and time do not exist on the calendar."""

    def f(name: str) -> Column:
        return _unescape(g[FIELDS.index(name)])

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), f("mon")).cast("int")
    local = F.try_make_timestamp_ntz(
        f("year").cast("int"), month, f("day").cast("int"), f("hh").cast("int"), f("mi").cast("int"),
        f("ss").cast("decimal(16,6)"),
    )
    offset_min = (f("off_h").cast("int") * 60 + f("off_m").cast("int")) * F.when(f("off_sign") == "-", -1).otherwise(1)
    event_time = F.timestamp_add("MINUTE", -offset_min, local)
    parts = F.split(f("request"), " ")
    three = F.size(parts) == 3
    duration = f("duration")
    return F.struct(
        (g.isNotNull() & local.isNotNull()).alias("valid"),
        f("client_ip").alias("client_ip"),
        f("ident").alias("ident"),
        F.when(f("user") != "-", f("user")).alias("user_name"),
        event_time.alias("event_time"),
        F.when(three, parts[0]).alias("method"),
        F.when(three, parts[1]).alias("target"),
        F.when(three, parts[2]).alias("protocol"),
        f("status").cast("int").alias("status"),
        F.when(f("size") != "-", f("size").try_cast("bigint")).alias("bytes"),
        _unquote(f("referer")).alias("referer"),
        _unquote(f("agent")).alias("agent"),
        F.when(duration != "", duration.try_cast("bigint")).alias("duration_us"),
    )


def parse_line(line: Column) -> Column:
    """Typed request fields of one line, as a struct (see `parse_fields`)."""
    return parse_fields(_groups(line))


def with_parsed(df: DataFrame, line: str = "line", out: str = "p") -> DataFrame:
    """Add the parsed struct `out` of column `line`. The line is matched once into a
    column of groups first, so the fields read that column instead of repeating the
    match, and the generated code stays small."""
    # The groups come out of a generator so that a filter on the parsed fields is not
    # pushed below it, which would evaluate the match twice.
    grouped = df.select("*", F.explode(F.array(_groups(F.col(line)))).alias("_groups"))
    return grouped.withColumn(out, parse_fields(F.col("_groups"))).drop("_groups")


def url_path(target: Column) -> Column:
    """The part of a request target before its first '?', as written."""
    return F.substring_index(target, "?", 1)


def is_crawler_agent(agent: Column) -> Column:
    """Self-declared crawlers: the agent contains 'bot', 'crawler' or 'spider', any case."""
    return F.coalesce(F.lower(agent).rlike("bot|crawler|spider"), F.lit(False))
