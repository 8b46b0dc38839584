"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters after which a letter starts a new word in title case: white space
# and ! ? @ " ^ # $ & ~ _ , . : ; + - * % / \ | [ ] ( ) { } < >.
# The apostrophe is not one of them, so "o'NEIL" becomes "O'neil".
WORD_DELIMITERS = r"""\s\p{Z}!?@"^#$&~_,.:;+\-*%/\\|\[\](){}<>"""

_SPLIT_AFTER_DELIMITER = f"(?<=[{WORD_DELIMITERS}])"


def title_case(c: Column) -> Column:
    """Upper-case each letter that starts the text or follows a delimiter and
    lower-case every other letter (Unicode case mapping).

    Spark's ``initcap`` only treats spaces as word breaks, so ``mary-jane``
    would stay ``Mary-jane``; here the text is split after every delimiter and
    each piece is capitalised.  Text of plain letters, digits and spaces needs
    no splitting.  NULL stays NULL.
    """
    pieces = F.split(c, _SPLIT_AFTER_DELIMITER, -1)
    capitalised = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.when(c.rlike(r"\A[A-Za-z0-9 ]*\z"), F.initcap(c)).otherwise(F.array_join(capitalised, ""))


def strip_white_space(c: Column) -> Column:
    """Remove surrounding white space of any kind (``trim`` only removes the
    space character)."""
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def normalized_label(c: Column) -> Column:
    """Trim surrounding white space and lower-case, so that spellings of one
    category or status that differ only in case and padding group together."""
    return F.lower(strip_white_space(c))


def blank_to_null(c: Column) -> Column:
    """The empty string becomes NULL; white space is left alone."""
    return F.nullif(c, F.lit(""))
