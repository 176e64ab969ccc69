"""Strict decoding of JSON payload text, and typing of decoded field text.

Everything here is a built-in Spark expression, so it runs inside the JVM
with whole-stage code generation where Spark supports it.

Validity: a payload is accepted only when its whole text, apart from JSON
white space around it, is exactly one JSON object (RFC 8259). Spark's JSON
reader stops after the first value and ignores what follows, so trailing
text is caught by parsing the payload twice, once wrapped as ``[value]`` and
once as ``{"v":value}``. Any text after the object breaks at least one of
the two wrappers: a leading ``,`` adds a second array element, a leading
``]`` closes the array early and breaks the object wrapper, anything else
breaks both. Single quotes, NaN, comments, leading zeros and raw control
characters inside strings are refused by the parser options.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.schemas import ABSENT_DEFAULTS, KNOWN_KEYS

# Parser options that make Spark's JSON reader follow RFC 8259.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

_TEXT_FIELDS = T.StructType([T.StructField(k, T.StringType()) for k in KNOWN_KEYS])
_WRAPPED = T.StructType([T.StructField("v", T.StringType())])

# A schema whose only field never occurs in a payload: parsing against it
# checks the syntax without copying any value.
_CORRUPT = "__corrupt_record"
_SKIP_WRAPPED = T.StructType([T.StructField("__absent", T.StringType()), T.StructField(_CORRUPT, T.StringType())])
_STRICT_WITH_CORRUPT = dict(STRICT_JSON, columnNameOfCorruptRecord=_CORRUPT)

# JSON white space only (space, tab, line feed, carriage return), then an object.
_STARTS_WITH_OBJECT = r"^[ \t\n\r]*\{"
_CLOSES_ARRAY = r"\}[ \t\n\r]*\]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_object_text(value) -> Column:
    """Compact text of the payload's single top-level JSON object, or null
    when the payload is not exactly one valid JSON object.

    As one expression this parses the payload several times; on large
    inputs prefer :func:`decode_frame`, which parses each payload once per
    wrapper and reuses the results.
    """
    v = _col(value)
    as_array = F.from_json(F.concat(F.lit("["), v, F.lit("]")), "array<string>", STRICT_JSON)
    as_field = F.from_json(F.concat(F.lit('{"v":'), v, F.lit("}")), _WRAPPED, STRICT_JSON)
    ok = v.rlike(_STARTS_WITH_OBJECT) & (F.size(as_array) == 1) & as_field.getField("v").isNotNull()
    return F.when(ok, F.element_at(as_array, 1))

# Each number of a valid payload, after whatever stands before it; strings are stepped over whole.
_NUMBERS = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# A field whose number Spark's JSON reader would write in another form.
_REWRITTEN_NUMBER = r'"\s*:\s*(?:-0|-?[0-9]+[.eE])'


def decode_frame(df: DataFrame, value: str = "value", more: tuple[str, ...] = ()) -> DataFrame:
    """Add ``malformed``, ``keys`` and the ten known keys as text to ``df``, and any key of ``more`` as ``more_<key>``.

    ``has_<key>`` tells for each key with a default whether the payload has
    it, be it as JSON null; it is false for a malformed payload.

    Strings come back unescaped, numbers and booleans as written, objects and
    arrays as compact JSON; a key that is absent or JSON null gives null.
    Spark's reader rewrites fractions, exponents and minus zero (``12.50`` to
    ``12.5``), so payloads with such a field are also read with their numbers
    in quotes.
    If a key repeats, its last value counts. ``keys`` lists the top-level
    key names in text order. Everything but ``malformed`` is null for a
    malformed payload.

    Read as ``[value]``, the payload must give exactly one object, whose
    fields are taken from the same parse. Only text that closes an array after
    an object could end that wrapper early, so only such text is also read as
    ``{"v":value}``, against a schema whose fields it lacks, which must not
    mark a corrupt record. Each step is its own projection; Spark does not
    inline a costly expression into a later projection that uses it several
    times, so nothing is parsed twice. Patterns and the list of keys cost about
    as much as the parse, so plain text searches first rule out the payloads
    that do not need them.
    """
    v = F.col(value)
    fields = T.StructType([*_TEXT_FIELDS.fields, *[T.StructField(k, T.StringType()) for k in more]])
    staged = df.select(
        "*",
        F.from_json(F.concat(F.lit("["), v, F.lit("]")), T.ArrayType(fields), STRICT_JSON).alias("__arr"),
        F.when(v.contains("]") & v.rlike(_CLOSES_ARRAY), F.from_json(F.concat(F.lit('{"v":'), v, F.lit("}")), _SKIP_WRAPPED, _STRICT_WITH_CORRUPT)
               .getField(_CORRUPT)).alias("__bad"),
        (v.startswith("{") | v.rlike(_STARTS_WITH_OBJECT)).alias("__starts"),
    )
    one_object = (F.size("__arr") == 1) & F.element_at("__arr", 1).isNotNull()
    valid = F.coalesce(F.col("__starts") & one_object & F.col("__bad").isNull(), F.lit(False))
    staged = staged.select("*", valid.alias("__valid")).drop("__bad", "__starts")
    quoted = F.regexp_replace(v, _NUMBERS, '$1"$2"')
    parsed = {f.name: F.get("__arr", F.lit(0)).getField(f.name) for f in fields}
    # What the reader makes of a fraction, an exponent or minus zero.
    rewritten = reduce(or_, [p.contains(".") | (p == "0") | (p == "-0") | p.contains("Infinity") for p in parsed.values()])
    # A key that has no value is absent, unless its name is in the text, perhaps with escapes.
    unclear = reduce(or_, [parsed[k].isNull() & (v.contains(k) | v.contains("\\")) for k in ABSENT_DEFAULTS])
    staged = staged.select(
        "*",
        F.when(F.col("__valid"), F.element_at("__arr", 1)).alias("__fields"),
        F.when(F.col("__valid") & rewritten & v.rlike(_REWRITTEN_NUMBER), F.from_json(quoted, fields, STRICT_JSON)).alias("__written"),
        F.when(F.col("__valid"), F.json_object_keys(v)).alias("keys"),
        F.when(F.col("__valid") & unclear, F.json_object_keys(v)).alias("__named"),
        (~F.col("__valid")).alias("malformed"),
    )

    def text(key: str) -> Column:
        plain = F.col("__fields").getField(key)
        nested = plain.startswith("{") | plain.startswith("[")
        return F.when(F.col("__written").isNull() | nested, plain).otherwise(F.col("__written").getField(key))

    def has(key: str) -> Column:
        return F.col("__fields").getField(key).isNotNull() | F.coalesce(F.array_contains("__named", F.lit(key)), F.lit(False))

    return staged.select(*df.columns, "malformed", "keys", *[has(k).alias(f"has_{k}") for k in ABSENT_DEFAULTS],
                         *[text(k).alias(k) for k in KNOWN_KEYS],
                         *[text(k).alias(f"more_{k}") for k in more])


# --- typing of decoded text -------------------------------------------------

_INTEGER_TEXT = r"^-?[0-9]+\z"

# 'YYYY-MM-DD', 'T' or one space, 'HH:MM:SS', optional 1-6 digit fraction,
# then 'Z', '+HH:MM', '-HH:MM' or ' UTC'.
_INSTANT_TEXT = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2}| UTC)\z"
)


def to_long(text) -> Column:
    """64-bit integer from text of an optional minus sign and digits; null otherwise."""
    t = _col(text)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("long"))


def to_boolean(text) -> Column:
    """Boolean from 'true' or 'false' in any letter case; null otherwise."""
    low = F.lower(_col(text))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def to_instant(text) -> Column:
    """UTC instant from the accepted timestamp forms; null for any other text
    or for a date or time that does not exist on the calendar."""
    t = _col(text)

    def part(at, length):
        return F.substring(t, at, length)

    # The form fixes where each part stands, so the text is matched only once.
    utc, named = t.endswith("Z"), t.endswith(" UTC")
    zone_length = F.when(utc, 1).when(named, 4).otherwise(6)
    seconds = t.substr(F.lit(18), F.length(t) - 17 - zone_length).cast("decimal(8,6)")
    zone = F.when(utc | named, F.lit("+00:00")).otherwise(F.right(t, F.lit(6)))
    ts = F.try_make_timestamp(
        part(1, 4).cast("int"),
        part(6, 2).cast("int"),
        part(9, 2).cast("int"),
        part(12, 2).cast("int"),
        part(15, 2).cast("int"),
        seconds,
        zone,
    )
    # make_timestamp rolls second 60 into the next minute; that is not a real instant.
    return F.when(t.rlike(_INSTANT_TEXT) & (part(18, 2).cast("int") < 60), ts)
