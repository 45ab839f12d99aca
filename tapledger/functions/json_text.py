"""Parse unvalidated JSON objects."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's parser is lenient by default; these options enforce standard JSON.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_CORRUPT_RECORD_COLUMN = "_unparsed"

# Matches a string literal, a brace, or a sequence of any other characters.
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[{}]|[^"{}]++'


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(data.cast("string"))


def parse_object(text: Column | str, schema_ddl: str) -> Column:
    """Parse the top-level JSON fields in ``schema_ddl`` into a struct; validate the result with :func:`is_object`.

    Missing fields are null, duplicate keys take their last value, trailing text is ignored,
    and numbers in string fields are converted to strings.
    """
    options = {
        **_STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    return F.from_json(text, f"{schema_ddl}, {_CORRUPT_RECORD_COLUMN} string", options)


def is_object(parsed: Column) -> Column:
    """Check whether the input to :func:`parse_object` was a JSON object. The result is never null."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def extract_leading_object(text: Column) -> Column:
    """Extract the leading JSON object from ``text``, discarding anything after its closing brace."""

    def scan_token(acc: Column, token: Column) -> Column:
        depth = (
            F.zeroifnull(acc["depth"])
            + (token == "{").cast("int")
            - (token == "}").cast("int")
        )
        is_prefix = acc["depth"].isNull() & (token != "{")
        updated = F.struct(
            F.when(~is_prefix, depth).alias("depth"),
            (acc["length"] + F.length(token)).alias("length"),
        )
        return F.when(acc["depth"] == 0, acc).otherwise(updated)

    initial = F.struct(F.lit(None).cast("int").alias("depth"), F.lit(0).alias("length"))
    return F.left(
        text,
        F.aggregate(
            F.regexp_extract_all(text, F.lit(_JSON_TOKEN_PATTERN), 0),
            initial,
            scan_token,
        )["length"],
    )


def object_entries(text: Column | str) -> Column:
    """Return a JSON object's top-level (key, value) pairs in order, including duplicates, or null for other input."""
    return F.map_entries(F.from_json(text, "map<string, string>", _STRICT_JSON_OPTIONS))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to avoid re-evaluation. Use at the top level of a ``select``.

    The optimizer inlines a regular column's expression into every filter that references it, which
    would parse the same payload many times. It does not push those filters down through a generator.
    """
    return F.explode(F.array(value))
