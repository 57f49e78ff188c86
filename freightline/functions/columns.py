"""Column expressions shared by the pipelines.

Each function returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation.  Lenient parsing uses the ``try_``
family, so bad text gives NULL under ANSI mode without changing the
caller's session.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_key(*parts: ColumnOrName, sep: str = "-") -> Column:
    """Composite key; NULL when any part is NULL (unlike ``concat_ws``)."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(col(p))
    return F.concat(*pieces)


def values_digest(*parts: ColumnOrName) -> Column:
    """128 bits, as two 64-bit hashes, that stand for the values: equal values, equal digests.

    Spark's hash passes over NULLs, so where they are is hashed as well.
    """
    values = [col(p) for p in parts]
    values += [v.isNull() for v in values]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def is_blank(c: ColumnOrName, blanks: Iterable[str] = ("",)) -> Column:
    """True when the value is NULL or one of the ``blanks`` spellings."""
    c = col(c)
    return c.isNull() | c.isin(*blanks)


def fill_blank(c: ColumnOrName, fallback: ColumnOrName | str,
               blanks: Iterable[str] = ("",)) -> Column:
    """Replace NULL and the chosen blank spellings with a column or label."""
    fb = fallback if isinstance(fallback, Column) else F.lit(fallback)
    return F.when(is_blank(c, blanks), fb).otherwise(col(c))


def flag(cond: Column) -> Column:
    """A predicate with NULL read as false."""
    return F.coalesce(cond, F.lit(False))


def recode(c: ColumnOrName, mapping: Mapping[str, str],
           default: ColumnOrName | None = None) -> Column:
    """Map codes through a literal map; unmapped codes take ``default``.

    ``default`` defaults to the input itself, so unmapped codes pass through.
    """
    c = col(c)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    if default is None:
        fallback = c
    else:
        fallback = default if isinstance(default, Column) else F.lit(default)
    return F.coalesce(F.try_element_at(lookup, c), fallback)


def strip_leading_zero(c: ColumnOrName) -> Column:
    """Remove exactly one leading zero."""
    return F.regexp_replace(col(c), "^0", "")


def blank_if_zeros(c: ColumnOrName) -> Column:
    """An all-zero string becomes ''; '007' is unchanged."""
    return F.regexp_replace(col(c), "^0+$", "")


def remove_tokens(c: ColumnOrName, tokens: Iterable[str]) -> Column:
    """Delete each literal token anywhere in the value, in the given order."""
    out = col(c)
    for t in tokens:
        out = F.replace(out, F.lit(t), F.lit(""))
    return out


def lenient_decimal(c: ColumnOrName, precision: int = 30, scale: int = 8) -> Column:
    """Trim number text and read it as decimal; unreadable text gives NULL."""
    return F.trim(col(c)).try_cast(f"decimal({precision},{scale})")


def digits_only(c: ColumnOrName) -> Column:
    return col(c).rlike("^[0-9]+$")


def safe_ratio(num: ColumnOrName, den: ColumnOrName, scale: float | None = None) -> Column:
    """num / den as double; a zero or NULL divisor gives NULL."""
    r = F.try_divide(col(num).cast("double"), col(den).cast("double"))
    return r * F.lit(scale) if scale is not None else r


def sum_columns(*cols: ColumnOrName) -> Column:
    """Row-wise sum that treats NULL as 0."""
    total: Column | None = None
    for c in cols:
        term = F.coalesce(col(c), F.lit(0))
        total = term if total is None else total + term
    return total


def clamp(c: ColumnOrName, lo: ColumnOrName | None = None,
          hi: ColumnOrName | None = None) -> Column:
    """Cap and floor; a NULL bound is ignored and a NULL value stays NULL."""
    c = col(c)
    out = c
    if hi is not None:
        out = F.least(out, col(hi))
    if lo is not None:
        out = F.greatest(out, col(lo))
    return F.when(c.isNotNull(), out)


def bucketize(c: ColumnOrName, edges: list[float], labels: list[str]) -> Column:
    """Label half-open ranges; values past the last edge (and NULL) get the last label."""
    c = col(c)
    expr = None
    for edge, label in zip(edges, labels):
        expr = (F.when(c < edge, label) if expr is None else expr.when(c < edge, label))
    return expr.otherwise(labels[-1])


def normalize_clock(c: ColumnOrName) -> Column:
    """'HHmmss' to 'HH:mm:ss' unless the third character is already ':'."""
    c = col(c)
    return F.when(F.substring(c, 3, 1) == ":", c).otherwise(
        F.concat(F.substring(c, 1, 2), F.lit(":"), F.substring(c, 3, 2), F.lit(":"),
                 F.substring(c, 5, 2)))
