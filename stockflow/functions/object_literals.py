"""Parse a product block's variants from its nested structure rather than by regex matching.

A block is a JavaScript object literal. Its tokens are converted to JSON so that the standard JSON
parser can validate the structure.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stockflow.session import register_module_by_value

_VARIANTS_TYPE = pa.list_(
    pa.struct(
        {
            "variant_title": pa.string(),
            "variant_available": pa.bool_(),
            "variant_qty": pa.int64(),
        }
    )
)
_PARSE_RESULT_TYPE = pa.struct({"variants": _VARIANTS_TYPE, "reason": pa.string()})
_TOKEN_PATTERN = re.compile(
    r"""\s*+(?:
        (?P<key>[\w$]++(?=\s*:))
      | (?P<string>`(?:[^`\\]++|\\.)*+` | "(?:[^"\\]++|\\.)*+" | '(?:[^'\\]++|\\.)*+')
      | (?P<integer>-?[0-9]{1,19}(?![0-9.eE]))
      | (?P<number>-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)
      | (?P<trailing_comma>,(?=\s*[\]}]))
      | (?P<as_in_json>[\[{](?!\s*,) | [\]}:,] | true | false | null)
      | (?P<stray>.)
    )""",
    re.VERBOSE | re.DOTALL,
)

register_module_by_value(__name__)


def _token_to_json(token: re.Match) -> str:
    text = token[token.lastgroup]
    match token.lastgroup:
        case "as_in_json":
            return text
        case "key":
            return f'"{text}"'
        case "string":
            return json.dumps(text[1:-1])
        case "integer":
            return f" {int(text)}"
        case "number":
            return " null"
        case "trailing_comma":
            return ""
    raise ValueError(f"Unexpected {text!r}")


def _get_typed_field(record: dict, key: str, expected_type: type) -> object:
    value = record.get(key)
    return (
        value
        if type(value) is expected_type
        and (expected_type is not int or -(2**63) <= value < 2**63)
        else None
    )


def parse_variants_literal(block: str) -> list[dict | None] | None:
    """Return one entry per element of the top-level ``variants`` array, or ``None`` for a malformed block."""
    try:
        product = json.loads(_TOKEN_PATTERN.sub(_token_to_json, block))
    except ValueError:
        return None
    return [
        (
            {
                "variant_title": _get_typed_field(variant, "title", str),
                "variant_available": _get_typed_field(
                    variant, "availableForSale", bool
                ),
                "variant_qty": _get_typed_field(variant, "quantityAvailable", int),
            }
            if isinstance(variant, dict)
            else None
        )
        for variant in _get_typed_field(product, "variants", list) or []
    ]


def _parse_block(block: str) -> dict:
    try:
        variants = parse_variants_literal(block)
    except RecursionError:
        return {"reason": "nested too deeply"}
    return {"reason": "malformed"} if variants is None else {"variants": variants}


def parse_variants(block: Column) -> Column:
    """Return a struct with the ``variants`` from :func:`parse_variants_literal`, or the ``reason`` parsing failed."""

    @F.arrow_udf(from_arrow_type(_PARSE_RESULT_TYPE))
    def parse_variants_udf(blocks: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_block(text.as_py() or "") for text in blocks], _PARSE_RESULT_TYPE
        )

    return parse_variants_udf(block)
