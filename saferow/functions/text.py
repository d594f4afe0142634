"""Native column expressions for cleaning and labelling free text.

All of these compile to built-in Spark expressions, so they run inside
whole-stage code generation with no Python worker involved.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by "strip": the Unicode whitespace set of Python's str.strip(),
# U+0009-U+000D, U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000. U+200B (zero-width space) is not in it.
STRIP_CHARS = (
    "\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Tokens of the plain-token rule, after strip, lower-casing and qualifier removal.
STANDARD_TOKENS = ["standard", "std", "std.", "s"]
OPTIONAL_TOKENS = ["optional", "opt", "o", "avl", "available", "avail"]
ABSENT_TOKENS = ["not available", "none", "n", "no"]

# One trailing qualifier: ( or [, no brackets inside, then ) or ] at the very end.
TRAILING_QUALIFIER = r"[(\[][^()\[\]]*[)\]]$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace (Python's definition, not Spark's trim)."""
    return F.btrim(_col(c), F.lit(STRIP_CHARS))


def null_tokens(c: str | Column, tokens: Iterable[str]) -> Column:
    """Null the value when it equals one of the missing-data tokens exactly."""
    col = _col(c)
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def lookup_or_keep(key: Column, mapping: Mapping[str, str], default: Column) -> Column:
    """Map `key` through a literal dictionary, falling back to `default`."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), key), default)


def normalize_upper_code(c: str | Column, fixes: Mapping[str, str]) -> Column:
    """Strip and upper-case; blank becomes null; known spellings are fixed, others kept."""
    k = F.upper(strip(c))
    return F.when(k == F.lit(""), F.lit(None).cast("string")).otherwise(lookup_or_keep(k, fixes, k))


def normalize_named_variant(c: str | Column, names: Mapping[str, str]) -> Column:
    """Strip; blank becomes null; case-insensitive variants map to a canonical name, others keep their case."""
    s = strip(c)
    return F.when(s == F.lit(""), F.lit(None).cast("string")).otherwise(lookup_or_keep(F.lower(s), names, s))


def _decimal_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) outside ASCII, and its ASCII value."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_tables()


def first_int(c: str | Column) -> Column:
    """The first maximal run of Unicode decimal digits, as a bigint; null when there is none."""
    run = F.regexp_extract(_col(c), r"\p{Nd}+", 0)
    ascii_run = F.translate(run, _DIGITS_FROM, _DIGITS_TO)
    return ascii_run.try_cast("bigint")


def rule_token(c: str | Column) -> Column:
    """What the plain-token rule compares: stripped, lower-cased, without one trailing qualifier, stripped again."""
    return strip(F.regexp_replace(F.lower(strip(c)), TRAILING_QUALIFIER, ""))


def rule_level(c: str | Column, added: Mapping[str, int] | None = None) -> Column:
    """Plain-token ordinal rule: 2 standard, 1 optional, 0 absent, null when unclear.

    The whole `rule_token` must be in one of the token lists. `added` holds further tokens with their levels.
    """
    core = rule_token(c)
    known = (
        F.when(core.isin(STANDARD_TOKENS), F.lit(2))
        .when(core.isin(OPTIONAL_TOKENS), F.lit(1))
        .when(core.isin(ABSENT_TOKENS), F.lit(0))
    )
    for token, level in (added or {}).items():
        known = known.when(core == token, F.lit(level))
    return known.otherwise(F.lit(None).cast("int"))


def rule_confidence(level: Column) -> Column:
    """The rule is either sure or silent: 'high' when it gives a level."""
    return F.when(level.isNotNull(), F.lit("high")).otherwise(F.lit(None).cast("string"))


def normalize_confidence(c: str | Column) -> Column:
    """Strip and lower-case a confidence; null unless it is high, medium or low."""
    v = F.lower(strip(c))
    return F.when(v.isin("high", "medium", "low"), v).otherwise(F.lit(None).cast("string"))
