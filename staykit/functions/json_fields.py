"""Field access on VARIANT records with the API's alias chains.

An alias chain takes the first *truthy* value, the way the channel manager's
clients read these payloads: absent keys, JSON null, "", false, numeric 0 and
empty arrays or objects are skipped, while the string "0.00" is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


FALSY_JSON = ("null", '""', "false", "[]", "{}")
NUMERIC_ZERO = r"^-?0*\.?0*([eE][+-]?[0-9]+)?$"


def truthy_json(v: Column) -> Column:
    """Truthiness from the value's JSON text: one serialisation, no type switch.

    Falsy: absent, null, "", false, [], {} and any spelling of numeric zero
    (strings are quoted in JSON, so the string "0.00" is not a number here).
    """
    j = F.to_json(v)
    return v.isNotNull() & ~j.isin(*FALSY_JSON) & ~F.regexp_like(j, F.lit(NUMERIC_ZERO))


def field(rec: Column, path: str) -> Column:
    """The VARIANT at a JSON path ('$.a.b'); SQL NULL when the key is absent."""
    return F.try_variant_get(rec, path, "variant")


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def as_text(v: Column) -> Column:
    """Scalar as text: strings as they are, numbers in their JSON form."""
    return F.try_variant_get(v, "$", "string")


def as_number(v: Column) -> Column:
    """JSON numbers, or strings that parse as numbers, as double; else NULL."""
    t = F.schema_of_variant(v)
    ok = (t == "STRING") | t.isin(*NUMERIC_TYPES) | F.startswith(t, F.lit("DECIMAL"))
    return F.when(ok, F.try_variant_get(v, "$", "double"))


def as_money(v: Column) -> Column:
    """Numbers and numeric strings as decimal(12,2), half-up; anything else NULL."""
    text = F.try_variant_get(v, "$", "string")
    return F.round(F.trim(text).try_cast("decimal(20,6)"), 2).try_cast("decimal(12,2)")


def as_iso_date(v: Column) -> Column:
    """A 'yyyy-MM-dd' string as a date; NULL when it is not a valid calendar date."""
    # The value is referenced once, so a filter on the date carries one copy of
    # the alias chain behind it; a non-matching text extracts to '' (no date).
    text = F.coalesce(F.try_variant_get(v, "$", "string"), F.lit(""))
    shaped = F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2})$", 1)
    return F.try_to_date(shaped, "yyyy-MM-dd")


def as_timestamp(v: Column) -> Column:
    return F.try_to_timestamp(F.try_variant_get(v, "$", "string"))


def extract_fields(df, rec: str, paths: dict[str, str], extra: tuple[str, ...] = ()):
    """Add one VARIANT column per JSON path, plus ``<name>__ok`` truthiness flags.

    Fields are pulled out of the record once and tested once, in separate
    projections, so the alias chains built on them stay small expressions.
    ``extra`` names VARIANT columns already on ``df`` that also get a flag.
    """
    r = F.col(rec)
    s1 = df.select("*", *[field(r, p).alias(n) for n, p in paths.items()])
    names = list(paths) + list(extra)
    return s1.select("*", *[truthy_json(F.col(n)).alias(f"{n}__ok") for n in names])


def pick(*names: str) -> Column:
    """First truthy of already extracted fields (see ``extract_fields``), else NULL."""
    out = F.lit(None).cast("variant")
    for n in reversed(names):
        out = F.when(F.col(f"{n}__ok"), F.col(n)).otherwise(out)
    return out
