"""Text helpers as native column expressions (no Python on executors)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when trimming: ASCII controls and
# space, the information separators, NEL, no-break space and the Unicode
# space separators. The same class works in Java regexes and in RE2.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters as a plain set, in code point order.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    Spark's one-argument ``trim`` removes only the ASCII space, so padded
    values such as a no-break space would survive it; trimming an explicit
    character set keeps the work a simple scan from both ends.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITESPACE_CHARS))


def sql_text(value: str) -> str:
    """``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_if_missing(column: str, tokens: Iterable[str]) -> Column:
    """Null when the text in ``column`` equals one of the missing-value tokens exactly.

    Written as SQL text: a literal column for every token would take Python
    longer to build than small tables take to read.
    """
    name = "`" + column.replace("`", "``") + "`"
    return F.expr(f"CASE WHEN {name} NOT IN ({', '.join(map(sql_text, tokens))}) THEN {name} END")


def null_missing_columns(df, columns: Iterable[str], tokens: Iterable[str]):
    """Apply :func:`null_if_missing` to every listed column present in ``df``."""
    toks = list(tokens)
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: null_if_missing(c, toks) for c in present})
