"""Text normalization and row hashing."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column, case_when
from tillhouse.settings import UNKNOWN

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace. ``trim`` alone would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_title_case(text: ColumnOrName) -> Column:
    """Return true if the text has cased letters and each run of them is one uppercase letter followed by lowercase."""
    upper = r"[\p{Lu}\p{Lt}]"
    cased = r"[\p{Lu}\p{Lt}\p{Ll}]"
    return as_column(text).rlike(cased) & ~as_column(text).rlike(
        rf"(?<!{cased})\p{{Ll}}|{cased}{upper}"
    )


def recode(text: ColumnOrName, aliases: Mapping[str, Sequence[str]]) -> Column:
    """Map each alias to its canonical value (its key) by exact match. Other values are unchanged."""
    text = as_column(text)
    return case_when(
        ((text.isin(*variants), canonical) for canonical, variants in aliases.items()),
        text,
    )


def fill_unknown(text: ColumnOrName) -> Column:
    """Replace nulls with the ``UNKNOWN`` placeholder."""
    return F.coalesce(text, F.lit(UNKNOWN))


def hash_columns(col_names: Iterable[str]) -> Column:
    """Return a 32-byte SHA-256 hash of the given columns. Null hashes differently from any non-null value."""
    return F.unhex(F.sha2(F.to_json(F.struct(*col_names)), 256))
