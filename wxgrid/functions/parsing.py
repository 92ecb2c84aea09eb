"""Value parsing and rounding expressions."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from wxgrid.functions.timeaxis import midnight
from wxgrid.schema import NUMBER_PATTERN


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text) -> Column:
    """The double a trimmed text spells when it is a plain decimal number, else null.

    Quality flags ('35s', '2.50V'), trace marks ('T'), 'VRB', '*', 'NaN', exponents and empty
    strings all give null: a plain cast would accept some of them ('5f', 'NaN'), and one NaN would
    spoil every mean it enters.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_rejected(text) -> Column:
    """True for a non-null text that does not parse as a plain number."""
    t = F.trim(_col(text))
    return t.isNotNull() & ~t.rlike(NUMBER_PATTERN)


def hhmm_time(day, value) -> Column:
    """Timestamp of an HHMM number on a day; null unless the number is a valid clock time.

    751 and 751.0 give 07:51, 130 gives 01:30, 779 gives null.
    """
    x = _col(value)
    hours = F.floor(x / 100)
    minutes = x - hours * 100
    valid = (x == F.floor(x)) & (x >= 0) & (hours <= 23) & (minutes <= 59)
    return F.when(
        valid, F.timestamp_add("MINUTE", (hours * 60 + minutes).cast("long"), midnight(_col(day)))
    )


def round_half_even(value, digits: int) -> Column:
    """Round to a number of decimals the way the report does: scale, round half to even, unscale.

    0.125 gives 0.12 and 1.015 gives 1.01 (1.015 * 100 is 101.49999... in binary).
    """
    scale = float(10**digits)
    return F.rint(_col(value) * scale) / scale


@pandas_udf(T.StringType())
def fold_ascii(names: pd.Series) -> pd.Series:
    """Compatibility-decompose text and drop what is not ASCII ('SÃO' becomes 'SAO')."""
    return names.map(
        lambda s: None
        if s is None
        else unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")
    )


def slugify(name) -> Column:
    """File-name slug of a station name: ASCII, lower case, words joined by single hyphens."""
    s = F.lower(fold_ascii(_col(name)))
    s = F.regexp_replace(s, r"[^\w\s-]", "")
    s = F.regexp_replace(s, r"[-\s]+", "-")
    return F.regexp_replace(s, r"^[-_]+|[-_]+$", "")
