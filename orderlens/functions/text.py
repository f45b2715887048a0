"""Text conforming: blank trimming and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of typed names: blank and tab.
BLANKS = " \t"


def trim_blanks(col: Column) -> Column:
    """Strip blanks and tabs from both ends."""
    return F.btrim(col, F.lit(BLANKS))


def title_case(col: Column) -> Column:
    """Title case in any script.

    A letter is upper case when it starts the string or follows a
    non-letter, otherwise lower case: ``delhi/ncr`` -> ``Delhi/Ncr``,
    ``mal d'kota`` -> ``Mal D'Kota``. Spark's ``initcap`` only starts words
    after white space, so the string is cut into runs of letters and
    non-letters and each letter run is capitalised. Plain words with blanks,
    as most names are, need no cutting.
    """
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)),
                     F.lower(F.substring(r, 2, 1 << 30)))).otherwise(r))
    return F.when(~col.rlike("[^A-Za-z ]"), F.initcap(col)) \
        .when(col.isNotNull(), F.array_join(fixed, ""))


def yes_flag(col: Column, true_words: tuple[str, ...] = ("yes",)) -> Column:
    """1 when the trimmed, lower-cased text is one of ``true_words``, else 0
    (null included)."""
    return F.when(F.lower(trim_blanks(col)).isin(*true_words), 1).otherwise(0)
