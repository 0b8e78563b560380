"""Message codecs: bytes to text and JSON records, and back, all JVM-side.

Decoding never fails a job: undecodable messages get a null record and a
false ``ok`` flag so callers can route them to a quarantine output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CORRUPT = "_corrupt_record"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(b: Column | str) -> Column:
    """Bytes decoded as UTF-8, each invalid byte replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(_col(b).cast("string"))


def is_utf8(b: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (null for null input)."""
    return F.is_valid_utf8(_col(b).cast("string"))


def utf8_bytes(s: Column | str) -> Column:
    """Text encoded as UTF-8 bytes; null stays null."""
    return F.encode(_col(s), "UTF-8")


def json_record(text: Column | str, schema: StructType) -> Column:
    """Parse one JSON object per value with a declared schema.

    The result struct carries the schema's fields plus ``_corrupt_record``,
    which holds the raw text whenever the value is not a JSON object or a field
    has the wrong JSON type (a string where an integer is declared, a fraction,
    an out-of-range number, truncated text).
    """
    full = StructType(list(schema.fields)).add(CORRUPT, "string")
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}
    record = F.from_json(_col(text), full, options)
    # Reading into a declared string accepts any JSON value, and text after the object is ignored.
    # The untyped value tells both apart.
    # In brackets, text after the object isn't valid JSON or makes a second element.
    values = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit("]")))
    value = F.try_variant_get(values, "$[0]", "variant")
    strict = F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False)) & F.try_variant_get(values, "$[1]", "variant").isNull()
    for field in schema.fields:
        if isinstance(field.dataType, StringType):
            kind = F.schema_of_variant(F.try_variant_get(values, f"$[0].{field.name}", "variant"))
            strict = strict & F.coalesce(kind.isin("STRING", "VOID"), F.lit(True))
    return F.when(_col(text).isNull() | strict, record).otherwise(record.withField(CORRUPT, _col(text)))


def record_ok(record: Column, required: list[str]) -> Column:
    """True when ``record`` parsed cleanly and every ``required`` field is present."""
    cond = record.isNotNull() & record[CORRUPT].isNull()
    for f in required:
        cond = cond & record[f].isNotNull()
    return F.coalesce(cond, F.lit(False))


def json_text(*fields: Column, keep_nulls: bool = True) -> Column:
    """A JSON object of the given named columns; nulls are written as JSON null."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false" if keep_nulls else "true"})
