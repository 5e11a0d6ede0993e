"""Column expressions: listing-code decoding, item keys, serving keys and tokenising."""

from simrec.functions.codes import (
    compose_item_key,
    decode_item_id,
    origin_item_id,
    parse_int,
    serving_key,
    split_item_key,
)
from simrec.functions.text import tokenize

__all__ = [
    "compose_item_key",
    "decode_item_id",
    "origin_item_id",
    "parse_int",
    "serving_key",
    "split_item_key",
    "tokenize",
]
