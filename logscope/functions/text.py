"""Column expressions that turn raw access-log bytes into typed request fields.

Everything is a built-in Spark expression, so parsing runs inside whole-stage
codegen on the executors with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.functions.timecols import MONTH_ABBREVIATIONS, month_number

# The five byte values that the Windows-1252 code page leaves undefined; the
# log decoder drops them.
CP1252_UNDEFINED = bytes([0x81, 0x8D, 0x8F, 0x90, 0x9D])


def _cp1252_translation() -> tuple[str, str]:
    """Map Latin-1 code points 0x80-0x9F to Windows-1252 characters.

    Decoding as ISO-8859-1 turns each byte into the code point of the same
    value. Windows-1252 differs from it only in 0x80-0x9F; the standard codec
    supplies the characters. Undefined bytes are placed last in the source
    string with no partner, which makes ``translate`` delete them.
    """
    defined = [b for b in range(0x80, 0xA0) if b not in CP1252_UNDEFINED]
    source = "".join(chr(b) for b in defined) + "".join(chr(b) for b in CP1252_UNDEFINED)
    target = bytes(defined).decode("cp1252")
    return source, target


_CP1252_FROM, _CP1252_TO = _cp1252_translation()


def decode_cp1252(raw: Column | str) -> Column:
    """Decode Windows-1252 bytes to text, dropping undefined bytes; never fails."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    text = F.decode(raw, "ISO-8859-1")
    # Few lines have such characters, and looking for them takes far less time than translating.
    return F.when(text.rlike("[\\x80-\\x9F]"), F.translate(text, _CP1252_FROM, _CP1252_TO)).otherwise(text)


_MONTHS = "|".join(MONTH_ABBREVIATIONS)

# Characters that separate words of a log line: space and tab.
BLANKS = " \t"

# A well-formed common-log-format line. Groups: host, day, month, year, hour,
# minute, second, offset, request text, status, size. The request may hold any
# character, and nothing but blanks may follow the size.
LINE_PATTERN = (
    r"(?s)^(\S+) \S+ \S+ "
    r"\[(\d{2})/(" + _MONTHS + r")/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-]\d{3,4})\] "
    r'"(.*)" (\d{3}) ([^ \t]+)[ \t]*\z'
)

# Fields of a line that matches LINE_PATTERN sit at fixed places: three
# space-separated words, then "[dd/MMM/yyyy:HH:mm:ss offset] " and the quoted
# request, then status and size at the end. Taking them with split and
# substring matches the pattern once per line instead of once per field.


def _without_blanks(text: Column) -> Column:
    """``text`` without :data:`BLANKS` at its ends.

    Trimming a set of characters goes through all of a text, trimming spaces only through its ends. So the
    set is used only where a tab is left there.
    """
    plain = F.trim(text)
    return F.when(plain.startswith("\t") | plain.endswith("\t"), F.trim(plain, F.lit(BLANKS))).otherwise(plain)


def _layout(record: Column) -> dict[str, Column]:
    parts = F.split(record, " ", 4)
    rest = F.get(parts, 3)
    after_time = F.substring(rest, 23, F.length(rest))
    offset = F.substring_index(after_time, "]", 1)
    tail = F.substring(after_time, F.length(offset) + 4, F.length(after_time))
    trimmed = F.when(tail.endswith(" ") | tail.endswith("\t"), F.rtrim(tail, F.lit(BLANKS))).otherwise(tail)
    size = F.substring_index(trimmed, " ", -1)
    return {
        "host": parts.getItem(0),
        "day": F.substring(rest, 2, 2), "month": F.substring(rest, 5, 3), "year": F.substring(rest, 9, 4),
        "hour": F.substring(rest, 14, 2), "minute": F.substring(rest, 17, 2), "second": F.substring(rest, 20, 2),
        "offset": offset,
        "request": F.substring(trimmed, 1, F.length(trimmed) - F.length(size) - 6),
        "status": F.substring(trimmed, F.length(trimmed) - F.length(size) - 3, 3),
        "size": size,
    }


def line_timestamp(fields: dict[str, Column]) -> Column:
    """Wall-clock time of a well-formed line, or null when the date does not exist."""
    sec = fields["second"].try_cast("int")
    ts = F.try_make_timestamp_ntz(
        fields["year"].try_cast("int"), month_number(fields["month"]), fields["day"].try_cast("int"),
        fields["hour"].try_cast("int"), fields["minute"].try_cast("int"), sec)
    # make_timestamp rolls second 60 over to the next minute; a log time never has it.
    return F.when(sec < 60, ts)


def split_request(request: Column) -> dict[str, Column]:
    """Method, resource and protocol of a quoted request text.

    The method is the first word (null when there is none); the protocol is the
    last word when it starts with ``HTTP/`` and is not also the first; the
    resource is what lies between them, with surrounding blanks removed.
    """
    # Only trims and substrings: paths with query strings of several
    # thousand characters make backtracking patterns quadratic.
    text = _without_blanks(request)
    first = F.substring_index(F.substring_index(text, " ", 1), "\t", 1)
    last = F.substring_index(F.substring_index(text, " ", -1), "\t", -1)
    has_protocol = (first != text) & last.startswith("HTTP/")
    after_first = F.substring(text, F.length(first) + 1, F.length(text))
    middle = F.when(has_protocol, F.substring(after_first, 1, F.length(after_first) - F.length(last))
                    ).otherwise(after_first)
    return {
        "method": F.when(text != "", first),
        "resource": _without_blanks(middle),
        "protocol": F.when(has_protocol, last),
    }


PARSED_FIELDS = ("host", "ts", "tz_offset", "method", "resource", "protocol", "status", "bytes")


def parse_records(df: DataFrame, record: str = "record") -> DataFrame:
    """Add the typed request fields of each decoded line, plus ``is_valid``.

    A line is valid when it matches :data:`LINE_PATTERN` and its date exists;
    fields of invalid lines are null. The work is split over projections so
    that the pattern match and the field layout are computed once per line
    and then only referenced.
    """
    layout = _layout(F.col(record))
    staged = df.withColumns({
        "_match": F.col(record).rlike(LINE_PATTERN),
        **{f"_{k}": v for k, v in layout.items()},
    })
    fields = {k: F.col(f"_{k}") for k in layout}
    req = split_request(F.col("_request"))
    staged = staged.withColumns({
        "_ts": line_timestamp(fields),
        "_method": req["method"], "_resource": req["resource"], "_protocol": req["protocol"],
    })
    staged = staged.withColumn("is_valid", F.coalesce(F.col("_match") & F.col("_ts").isNotNull(), F.lit(False)))

    def keep(c: Column) -> Column:
        return F.when(F.col("is_valid"), c)

    size = F.col("_size")
    parsed = {
        "host": keep(F.col("_host")),
        "ts": keep(F.col("_ts")),
        "tz_offset": keep(F.col("_offset")),
        "method": keep(F.col("_method")),
        "resource": keep(F.col("_resource")),
        "protocol": keep(F.col("_protocol")),
        "status": keep(F.col("_status").try_cast("int")),
        "bytes": keep(F.when(size.rlike(r"^[0-9]+\z"), size.try_cast("bigint"))),
    }
    out = staged.withColumns(parsed)
    # Filters on columns move below the steps that made them, where each mention of a field parses the line
    # again. They stay above a generator, so every line is parsed once.
    fields = ["is_valid", *parsed]
    return out.select(*[c for c in out.columns if not c.startswith("_") and c not in fields],
                      F.inline(F.array(F.struct(*fields))))


def invalid_reason(record: Column) -> Column:
    """Short text naming why a line is not a well-formed request line."""
    return (
        F.when(F.regexp_replace(record, r"\s", "") == "", F.lit("blank line"))
        .when(~record.rlike(r"^\S+ \S+ \S+ \["), F.lit("not a log line"))
        .when(~record.rlike(r"^\S+ \S+ \S+ \[[^\]]*\] "), F.lit("missing or broken time bracket"))
        .when(~record.rlike(r'\] "'), F.lit("missing request"))
        .when(~record.rlike(LINE_PATTERN), F.lit("cut short or malformed fields"))
        .otherwise(F.lit("impossible date or time"))
    )


def render_log_line(host: Column, ts: Column, tz_offset: Column, method: Column,
                    resource: Column, protocol: Column, status: Column, size: Column) -> Column:
    """A request in the common log format; a null offset renders as ``-0400``."""
    request = F.when(method.isNull(), F.lit("")).otherwise(F.concat_ws(" ", method, resource, protocol))
    return F.concat(
        host, F.lit(" - - ["), F.date_format(ts, "dd/MMM/yyyy:HH:mm:ss"), F.lit(" "),
        F.coalesce(tz_offset, F.lit("-0400")), F.lit('] "'), request, F.lit('" '),
        status.cast("string"), F.lit(" "), F.coalesce(size.cast("string"), F.lit("-")),
    )


def query_value(resource: Column | str, name: str) -> Column:
    """The value, as sent, of a resource's first query parameter ``name``; null without one."""
    resource = F.col(resource) if isinstance(resource, str) else resource
    query = F.when(F.contains(resource, F.lit("?")), F.regexp_replace(resource, r"^[^?]*\?", ""))
    first = F.get(F.filter(F.split(query, "&"), lambda part: F.substring_index(part, "=", 1) == name), F.lit(0))
    return F.substring(first, len(name) + 2, 2**31 - 1)


# Percent codes of one character in UTF-8, by the length and first byte of its encoding.
_NEXT = "%[89AB][0-9A-F]"
UTF8_CODES = "|".join([
    "%[0-7][0-9A-F]",
    f"%(?:C[2-9A-F]|D[0-9A-F]){_NEXT}",
    f"%E0%[AB][0-9A-F]{_NEXT}",
    f"%E[1-9A-CEF]{_NEXT}{_NEXT}",
    f"%ED%[89][0-9A-F]{_NEXT}",
    f"%F0%[9AB][0-9A-F]{_NEXT}{_NEXT}",
    f"%F[1-3]{_NEXT}{_NEXT}{_NEXT}",
    f"%F4%8[0-9A-F]{_NEXT}{_NEXT}",
])


def form_decoded(value: Column | str) -> Column:
    """A form's value as text: + is a blank, and percent codes are characters where they are valid UTF-8.

    Other percent signs stay as written, where decoders for whole values would fail.
    """
    parts = F.regexp_extract_all(F.translate(value, "+", " "), F.lit(f"(?is){UTF8_CODES}|[^%]+|%"), F.lit(0))
    code = lambda part: part.startswith("%") & (F.length(part) > 1)
    return F.array_join(F.transform(parts, lambda part: F.when(
        code(part), F.decode(F.unhex(F.translate(part, "%", "")), "UTF-8")).otherwise(part)), "")
