"""Scalar column functions.

Each returns a ``Column`` built from built-in Spark expressions, so it runs
inside whole-stage code generation with no Python on the executors.  All are
safe under ANSI mode: malformed input gives NULL, never an error.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Abbreviated Bulgarian month names as the HTML job board prints them, January to December.
BULGARIAN_MONTHS = ["ян", "фев", "мар", "апр", "май", "юни", "юли", "авг", "сеп", "окт", "ное", "дек"]

# Geocoder precision levels whose formatted address is shortened to its last two parts.
PRECISE_LOCATION_TYPES = ["ROOFTOP", "RANGE_INTERPOLATED", "GEOMETRIC_CENTER"]


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_html(c: ColumnOrName) -> Column:
    """Delete every ``<...>`` tag, then ``&nbsp;``, then ``&amp;``.

    Other entities such as ``&lt;`` stay as they are; the text is not decoded.
    """
    no_tags = F.regexp_replace(_col(c), r"<[^<>]*>", "")
    return F.replace(F.replace(no_tags, F.lit("&nbsp;"), F.lit("")), F.lit("&amp;"), F.lit(""))


def epoch_millis(c: ColumnOrName) -> Column:
    """Epoch milliseconds to a timestamp that keeps the milliseconds."""
    return F.timestamp_millis(_col(c))


def fill_posted_at(posted_at_millis: ColumnOrName, ingested: ColumnOrName) -> Column:
    """Posting time, or midnight of the day before ingestion when it is unknown."""
    fallback = F.date_sub(F.to_date(_col(ingested)), 1).cast("timestamp")
    return F.coalesce(epoch_millis(posted_at_millis), fallback)


def url_segment(c: ColumnOrName, index: int = 6) -> Column:
    """Zero-based ``index``-th segment of a link split on ``/``; NULL past the end."""
    return F.get(F.split(_col(c), "/"), index)


def date_key(c: ColumnOrName) -> Column:
    """Date to the integer ``yyyyMMdd``."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_labels(c: ColumnOrName, style: str) -> Column:
    """The day-month label a board prints for a date.

    ``"bg"``: unpadded day and abbreviated Bulgarian month (``5 май``).
    ``"en"``: two-digit day and English month name (``05 May``).
    """
    d = _col(c)
    if style == "bg":
        months = F.array(*[F.lit(m) for m in BULGARIAN_MONTHS])
        return F.concat_ws(" ", F.dayofmonth(d).cast("string"), F.element_at(months, F.month(d)))
    if style == "en":
        return F.concat_ws(" ", F.lpad(F.dayofmonth(d).cast("string"), 2, "0"), F.date_format(d, "MMMM"))
    raise ValueError(f"unknown label style {style!r}")


def row_fingerprint(cols: Sequence[ColumnOrName]) -> Column:
    """64-bit hash of several columns in which a NULL differs from any value, at every level.

    ``xxhash64`` alone skips NULLs, so a value moving to a neighbouring column,
    field or element would keep the hash.  The columns are hashed as JSON text
    that names every field and keeps NULLs and microseconds.
    """
    named = F.struct(*[_col(c).alias(f"c{k}") for k, c in enumerate(cols)])
    return F.xxhash64(F.to_json(named, {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}))


def row_hash_key(cols: Sequence[ColumnOrName]) -> Column:
    """Lowercase hex SHA-256 of the columns' UTF-8 text joined with no separator.

    NULL when any input is NULL.
    """
    return F.sha2(F.concat(*[_col(c).cast("string") for c in cols]), 256)


def composite_id(cols: Sequence[ColumnOrName], sep: str = "") -> Column:
    """One text id from several columns; an output id only, never a join key."""
    parts = [_col(c).cast("string") for c in cols]
    return F.concat(*parts) if sep == "" else F.concat_ws(sep, *parts)


def display_number(c: ColumnOrName, signed: bool = False) -> Column:
    """Display text such as ``$46,123.45``, ``41.2%`` or ``#1`` to a double.

    Keeps digits and ``.`` (and ``-`` when ``signed``); NULL if what is left is
    not a number.
    """
    pattern = r"[^0-9.\-]" if signed else r"[^0-9.]"
    kept = F.regexp_replace(_col(c), pattern, "")
    return F.when(kept != "", kept).try_cast("double")


def address_tail(address: ColumnOrName, location_type: ColumnOrName) -> Column:
    """The last two comma-separated parts of precise addresses, untrimmed."""
    a = _col(address)
    return F.when(
        _col(location_type).isin(*PRECISE_LOCATION_TYPES), F.substring_index(a, ",", -2)
    ).otherwise(a)


def team_size_bucket(c: ColumnOrName) -> Column:
    """Team size text to a size band.

    NULL is ``Other``; text with ``-`` loses its spaces; ASCII digits map to
    ``2-10`` (1-10), ``11-50``, ``51-200``, ``201-1000`` or ``1000+`` (any other
    number, 0 included); anything else is ``Not Available``.
    """
    t = _col(c)
    n = t.try_cast("decimal(38,0)")
    is_digits = t.rlike(r"^[0-9]+$")
    return (
        F.when(t.isNull(), F.lit("Other"))
        .when(t.contains("-"), F.replace(F.trim(t), F.lit(" "), F.lit("")))
        .when(is_digits & n.between(1, 10), F.lit("2-10"))
        .when(is_digits & n.between(11, 50), F.lit("11-50"))
        .when(is_digits & n.between(51, 200), F.lit("51-200"))
        .when(is_digits & n.between(201, 1000), F.lit("201-1000"))
        .when(is_digits, F.lit("1000+"))
        .otherwise(F.lit("Not Available"))
    )


def null_safe_equal(cols: Iterable[str], left: str, right: str) -> Column:
    """True when every named column is equal on both sides, NULLs equal."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def loose_name_key(c: ColumnOrName) -> Column:
    """A company name for loose matching: lower case (Unicode), trimmed, single spaces."""
    t = F.regexp_replace(F.lower(_col(c)), r"(?U)\s+", " ")
    return F.regexp_replace(t, r"^ | $", "")
