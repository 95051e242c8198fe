"""Case and whitespace normalisation for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    transform,
    when,
)

from tillroll.functions.columns import ColumnOrName, apply_rule, as_column

# Code points with the Unicode White_Space property, and the equivalent regex character class.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))
SPACE = r"\p{IsWhite_Space}"

BYTE_ORDER_MARK = chr(0xFEFF)

# Trimmed ASCII text in title case. The range ! to @ contains only digits and punctuation.
_IN_TITLE_CASE = r"^[A-Z][a-z]*+(?:[ -@]++[A-Z][a-z]*+)*+[!-@]*+\z"
_PLAIN_WORDS = r"^ *+[A-Za-z][A-Za-z ]*+[0-9]*+ *+\z"
_CASED_OR_UNCASED_RUN = r"\p{LC}++|\P{LC}++"
_WORD = r"[\p{L}\p{M}\p{N}]+"


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in ``trim`` strips only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    text = as_column(text)
    return text.isNull() | text.rlike(rf"^{SPACE}*+\z")


def title_case(text: ColumnOrName) -> Column:
    """Trim, then capitalise each letter that does not follow another letter: ``T-Shirt``, ``4K Tv``.

    Return null for blank text.
    """
    return apply_rule(text, _title_case)


def _title_case(text: Column) -> Column:
    # Fast paths: most values are already in title case or are plain words that initcap handles. Since initcap treats
    # only spaces as word boundaries, the rest fall back to the slower path of capitalising each run separately.
    runs = regexp_extract_all(trim(text), lit(_CASED_OR_UNCASED_RUN), 0)
    title_cased = array_join(transform(runs, initcap), "")
    return (
        when(text.rlike(_IN_TITLE_CASE), text)
        .when(text.rlike(_PLAIN_WORDS), initcap(F.trim(text)))
        .when(~is_blank(text), title_cased)
    )


def lower_case(text: ColumnOrName) -> Column:
    """Trim and lowercase the text. Return null for blank text."""
    return lower(nullif(trim(text), lit("")))


def words(text: ColumnOrName) -> Column:
    """Extract the distinct lowercase words, where a word is a sequence of letters and digits."""
    return array_distinct(regexp_extract_all(lower(text), lit(_WORD), 0))
