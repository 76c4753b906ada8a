"""Cashtag extraction and the JSON array text that stores it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mention_signals.config import CASHTAG_PATTERN

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_cashtags(text: Column) -> Column:
    """Sorted distinct cashtag symbols of a text; [] when the text is NULL or has none.

    The pattern has no word boundary and is case-sensitive: '$Zorb' gives 'Z',
    '$ZORBXY' gives 'ZORBX' and 'US$A' gives 'A'.
    """
    found = F.regexp_extract_all(text, F.lit(CASHTAG_PATTERN), 1)
    return F.coalesce(
        F.array_sort(F.array_distinct(found)),
        F.array().cast("array<string>"),
    )


def cashtag_json(text: Column) -> Column:
    """JSON array text of the cashtags of a text, as the raw post table stores them."""
    return F.to_json(extract_cashtags(text))


def parse_ticker_array(json_text: Column) -> Column:
    """Stored ticker JSON as array<string>; null elements and repeats are kept.

    Anything but exactly one JSON array gives NULL. `from_json` alone ignores text after
    the array, so the text is parsed twice: as an object's value, which must be an array,
    and as a list's content, which must be a single element.
    """
    value = F.from_json(F.concat(F.lit('{"a":'), json_text, F.lit("}")), "a array<string>", STRICT_JSON)
    alone = F.from_json(F.concat(F.lit("["), json_text, F.lit("]")), "array<string>", STRICT_JSON)
    return F.when(F.size(alone) == 1, value["a"])
