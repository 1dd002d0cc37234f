"""String helpers for tags, titles and keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
OPTION_SEPARATOR = " / "


def strip(text: Column, characters: str = WHITE_SPACE) -> Column:
    """Remove the given characters, by default Unicode whitespace, from both ends."""
    return F.btrim(text, F.lit(characters))


def remove_commas(text: Column) -> Column:
    """Remove thousands separators from a numeric string."""
    return F.replace(text, F.lit(","), F.lit(""))


def split_tags(tags: Column) -> Column:
    """Split on commas and strip each tag. Empty tags are kept; null input returns an empty array."""
    return F.coalesce(
        F.transform(F.split(tags, ","), lambda tag: strip(tag)), F.array()
    )


def format_list(strings: Column) -> Column:
    """Format an array of strings as a Python list literal: ``['eco', 'gift idea']``."""

    def quote_string(text: Column) -> Column:
        for character in "\\\n\r\t":
            text = F.replace(text, F.lit(character), F.lit(repr(character)[1:-1]))
        single_quoted = F.concat(
            F.lit("'"), F.replace(text, F.lit("'"), F.lit("\\'")), F.lit("'")
        )
        double_quoted = F.concat(F.lit('"'), text, F.lit('"'))
        return F.when(
            text.contains("'") & ~text.contains('"'), double_quoted
        ).otherwise(single_quoted)

    return F.concat(
        F.lit("["),
        F.array_join(F.transform(strings, quote_string), ", ", "None"),
        F.lit("]"),
    )


def words(text: Column) -> Column:
    """Split text on whitespace into lowercase tokens, preserving order."""
    return F.array_remove(F.split(F.lower(text), f"[{WHITE_SPACE}]+"), "")


def normalize_title(title: Column) -> Column:
    """Lowercase and trim a title, collapsing each run of whitespace to one space."""
    return F.array_join(words(title), " ")


def variant_key(product_id: Column, variant_title: Column) -> Column:
    """Build the ``<product_id>_<variant_title>`` key that identifies a variant in reports."""
    return F.concat(product_id.cast("string"), F.lit("_"), variant_title)
