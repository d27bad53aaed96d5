"""Decoding and parsing of order messages.

Producers write a missing value as the bare token ``NaN``, which is not JSON.
Spark's JSON reader accepts it as a number and hands it to a string field as the
text ``"NaN"`` (quotes included); a producer may also send the text ``NaN``. All
of these mean "missing" and become NULL here.
"""

from pyspark.sql import Column, DataFrame, functions as F, types as T

from mercato.schemas import ORDER_PAYLOAD

_ORDER_ID = T.StructType([T.StructField("order_id", T.StringType())])

# Texts that stand for a missing value after JSON parsing.
MISSING_TOKENS = ["NaN", '"NaN"']


def decode_utf8(c: Column) -> Column:
    """Binary message key or value as UTF-8 text; NULL stays NULL."""
    return c.cast("string")


def clean_missing(c: Column) -> Column:
    """NULL for the NaN forms a producer uses for missing values."""
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def _one_object(text: Column, schema) -> Column:
    """The struct of a text that is exactly one complete JSON object, else NULL.

    Read as the only element of an array, a text with anything before, after
    or beside its object is either malformed or has another number of elements.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema),
                        {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"})
    return F.transform(F.array(items), lambda found: F.when(F.size(found) == 1, found[0]))[0]


def raw_payload_struct(text: Column, schema=ORDER_PAYLOAD) -> Column:
    """The payload parsed once into a struct of text fields, NULL unless an object.

    Select this into its own column before reading fields, so the JSON is
    parsed once per row (see :func:`clean_payload_fields`).
    """
    return _one_object(text, schema)


def clean_payload_fields(parsed: Column, schema=ORDER_PAYLOAD) -> list[Column]:
    """Cleaned text fields of a struct from :func:`raw_payload_struct`."""
    return [clean_missing(parsed.getField(f.name)).alias(f.name) for f in schema.fields]


def parse_order_payload(text: Column, schema=ORDER_PAYLOAD) -> Column:
    """Struct of the payload's fields as cleaned text.

    Anything that is not one JSON object (plain text, truncated JSON, an array,
    empty text, NULL) gives a struct whose fields are all NULL. Convenient for
    reading one or two fields; use :func:`raw_payload_struct` in its own
    projection when reading many.
    """
    parsed = raw_payload_struct(text, schema)
    return F.struct(*clean_payload_fields(parsed, schema))


def with_payload_order_id(df: DataFrame, text: Column, name: str = "order_id") -> DataFrame:
    """``df`` plus the payload's cleaned order id, parsing each payload once.

    The parsed value leaves through a generator so that filters on it are not
    pushed below the parse (which would parse the JSON again).
    """
    parsed = F.struct(F.struct(*[F.col(c) for c in df.columns]).alias("_row"),
                      raw_payload_struct(text, _ORDER_ID).alias("_p"))
    staged = df.select(F.inline(F.array(parsed)))
    return staged.select("_row.*", clean_missing(F.col("_p").getField("order_id")).alias(name))


def payload_reject_reason(text: Column, order_id: Column) -> Column:
    """Why a payload yields no order, or NULL when it does.

    ``order_id`` is the cleaned field from :func:`parse_order_payload`.
    'empty': NULL or empty text; 'not_object': not one complete JSON object;
    'no_order_id': an object whose order_id is absent, null or NaN.
    """
    is_object = _one_object(text, _ORDER_ID).isNotNull()
    return (
        F.when(text.isNull() | (text == ""), F.lit("empty"))
        .when(~is_object, F.lit("not_object"))
        .when(order_id.isNull(), F.lit("no_order_id"))
    )
