"""Decode HTTP response bodies using their declared charset."""

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_CHARSET = "iso-8859-1"
FALLBACK_CHARSET = "utf-8"

_CHARSET_PATTERN = re.compile(r""";\s*charset\s*=\s*["']?\s*([^\s;"']+)""")


def decode_response(body: bytes, content_type: str | None) -> tuple[str, str]:
    """Return the lowercase name of the charset used and the decoded text. Undecodable bytes become U+FFFD."""
    charset_match = _CHARSET_PATTERN.search((content_type or "").lower())
    charset = charset_match[1] if charset_match else DEFAULT_CHARSET
    try:
        # Python skips the codec lookup for an empty body, and some codecs produce lone surrogates.
        b"text".decode(charset, "replace")
        return charset, body.decode(charset, "replace").encode().decode()
    except (LookupError, ValueError):
        return FALLBACK_CHARSET, body.decode(FALLBACK_CHARSET, "replace")


def decode_response_column(body: Column, content_type: Column) -> Column:
    """Apply `decode_response`, returning a struct of `charset` and `html`. Both are null for a null body.

    Uses a UDF because Spark supports too few charsets natively.
    """
    result_type = pa.struct({"charset": pa.string(), "html": pa.string()})

    def decode_batch(bodies: pa.Array, content_types: pa.Array) -> pa.Array:
        responses = zip(bodies.to_pylist(), content_types.to_pylist())
        return pa.array(
            [
                (None, None) if data is None else decode_response(data, header)
                for data, header in responses
            ],
            result_type,
        )

    return F.arrow_udf(decode_batch, "charset STRING, html STRING")(body, content_type)
