"""Text cleaning for keys and resource types.

Schedule exports carry keys padded with spaces, tabs or no-break spaces. A key is
compared after stripping white space at both ends; letter case is significant and
null stays null (a whitespace-only cell becomes '').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts (29 of them, all in the BMP):
# ASCII controls, NEL, no-break space, Ogham space, the U+2000 block, line and
# paragraph separators, narrow no-break space, medium mathematical space and the
# ideographic space. Spark's trim() only removes ' ', so the set is explicit.
WHITESPACE = "".join(ch for ch in map(chr, range(0x10000)) if ch.isspace())

# Resource type classes a calculation can act on.
MATERIAL = "material"
LABOR = "labor"
NONLABOR = "nonlabor"
KNOWN_CLASSES = (MATERIAL, LABOR, NONLABOR)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Cast to string and strip Unicode white space at both ends, keeping case."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITESPACE))


def is_padded(c: Column | str) -> Column:
    """True when a non-null cell changes under clean_text."""
    col = _col(c)
    return col.isNotNull() & (clean_text(col) != col)


def fold_type(c: Column | str) -> Column:
    """Lower-cased clean type, used only for comparisons; stored types keep their case."""
    return F.lower(clean_text(c))


def type_class(c: Column | str) -> Column:
    """'material', 'labor' or 'nonlabor' for the folded type, else 'other' (null included)."""
    folded = fold_type(c)
    return F.when(folded.isin(*KNOWN_CLASSES), folded).otherwise(F.lit("other"))


def title_case(c: Column | str) -> Column:
    """Title-case a string: a letter at the start or after a non-letter is upper case,
    every other letter lower case ('non-labor' -> 'Non-Labor', 'NONLABOR' -> 'Nonlabor').

    Spark's initcap only starts words after white space, so the rule is applied per
    character with a higher-order function; it stays inside whole-stage codegen.
    """
    chars = F.split(_col(c).cast("string"), "")
    titled = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.element_at(chars, i).rlike(r"^\p{L}$"), F.upper(ch)
        ).otherwise(F.lower(ch)),
    )
    return F.when(_col(c).isNotNull(), F.array_join(titled, ""))
