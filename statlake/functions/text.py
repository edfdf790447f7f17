"""Text expressions used as join keys and identifiers.

Everything here is a native Spark column expression, so it runs inside
whole-stage code generation instead of a Python worker.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() sees it: Java's (?U)\s plus the
# four information separators U+001C..U+001F.
WHITESPACE_CLASS = r"\s\x{1C}-\x{1F}"

# Deprecation markers of catalog names, in the order they are looked for.
DEPRECATION_MARKERS = ("inativa", "descontinuada", "descontinuado", "discontinued",
                       "descontinued", "inactive")


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Map every precomposed letter to its base letter, and every mark to nothing.

    Built from the Unicode database by rule: a character whose canonical
    decomposition (NFD) is one base character and otherwise marks maps to that
    base character. ``translate`` then folds it in one pass, and deletes the
    marks, which have no counterpart. Only Hangul syllables decompose to several
    letters; see ``_hangul_letters``.
    """
    src, dst, marks = [], [], []
    for code in range(0xC0, 0x110000):
        ch = chr(code)
        if unicodedata.category(ch).startswith("M"):
            marks.append(ch)
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src + marks), "".join(dst)


def _hangul_letters(col: Column) -> Column:
    """Hangul syllables written as their two or three letters.

    Syllables are numbered in the order of their first, middle and last letters,
    of which there are 19, 21 and 28, having no last letter being the first of the 28.
    """
    first, middle, last = ("".join(map(chr, range(start, start + n))) for start, n in ((0x1100, 19), (0x1161, 21), (0x11A8, 27)))

    def letters(char: Column) -> Column:
        place = F.ascii(char) - 0xAC00
        final = (place % 28).cast("int")
        parts = [F.substring(F.lit(first), F.floor(place / 588).cast("int") + 1, F.lit(1)),
                 F.substring(F.lit(middle), F.floor(place % 588 / 28).cast("int") + 1, F.lit(1)),
                 F.when(final > 0, F.substring(F.lit(last), final, F.lit(1))).otherwise("")]
        return F.when(char.between("\uac00", "\ud7a3"), F.concat(*parts)).otherwise(char)

    return F.when(col.rlike("[\uac00-\ud7a3]"), F.array_join(F.transform(F.split(col, ""), letters), "")).otherwise(col)


def fold_accents(col: Column | str) -> Column:
    """Canonical decomposition with combining marks removed; case and punctuation kept. Null stays null."""
    src, dst = _fold_table()
    c = F.col(col) if isinstance(col, str) else col
    return _hangul_letters(F.translate(c, src, dst))


def match_key(col: Column | str) -> Column:
    """Accent-folded, lower-cased, only ASCII letters and digits kept."""
    return F.regexp_replace(F.lower(fold_accents(col)), "[^a-z0-9]", "")


def territory_key(col: Column | str) -> Column:
    """Join key of a territory code: all-digit text loses its leading zeros
    ('035' equals '35'); any other text is compared as it is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike("^[0-9]+$"), F.regexp_replace(c, "^0+(?=[0-9])", "")).otherwise(c)


def variable_id(name: Column | str) -> Column:
    """Variable ID of a catalog display name.

    Trim white space; find the first deprecation marker present in any case
    (even inside a word) and delete all its occurrences; keep only ASCII
    letters, digits and white space; turn white-space runs into '_'; append
    '_<marker>'; collapse '_' runs; lower-case; strip '_' at both ends.
    """
    c = F.col(name) if isinstance(name, str) else name
    trimmed = F.regexp_replace(c, f"(?U)^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")
    marker = F.coalesce(*[F.when(trimmed.rlike(f"(?iu){m}"), F.lit(m)) for m in DEPRECATION_MARKERS])
    without = F.when(marker.isNull(), trimmed).otherwise(
        F.regexp_replace(trimmed, F.concat(F.lit("(?iu)"), marker), F.lit("")))
    kept = F.regexp_replace(without, f"(?U)[^A-Za-z0-9{WHITESPACE_CLASS}]", "")
    underscored = F.regexp_replace(kept, f"(?U)[{WHITESPACE_CLASS}]+", "_")
    tagged = F.when(marker.isNotNull(), F.concat(underscored, F.lit("_"), marker)).otherwise(underscored)
    collapsed = F.lower(F.regexp_replace(tagged, "_+", "_"))
    return F.regexp_replace(collapsed, "^_+|_+$", "")


def clean_label(col: Column | str) -> Column:
    """Remove every Unicode white-space character and '/' (dataset and file names)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"(?U)[{WHITESPACE_CLASS}/]", "")


def plain_number_text(col: Column | str) -> Column:
    """Render a double as decimal text without exponent notation.

    Spark prints the shortest text that reads back to the same double but
    switches to ``1.2E7`` form for large and small magnitudes. The exponent is
    expanded by moving the decimal point, so the text still reads back
    exactly. NaN and infinities keep their names; null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = c.cast("string")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).cast("int")
    negative = mantissa.startswith("-")
    unsigned = F.regexp_replace(mantissa, "^-", "")
    int_part = F.substring_index(unsigned, ".", 1)
    frac_part = F.regexp_replace(F.substring_index(unsigned, ".", -1), "0+$", "")
    digits = F.concat(int_part, frac_part)
    point = F.length(int_part) + exponent
    body = (
        F.when(point >= F.length(digits),
               F.concat(digits, F.repeat(F.lit("0"), point - F.length(digits))))
        .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .otherwise(F.concat(F.left(digits, point), F.lit("."),
                            F.right(digits, F.length(digits) - point)))
    )
    expanded = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), body)
    return F.when(s.contains("E") & ~s.contains("Infinity"), expanded).otherwise(s)
