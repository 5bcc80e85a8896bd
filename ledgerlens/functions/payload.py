"""Validation of JSON scoring payloads and of scoring-service responses.

JSON is parsed once into a variant; each field's JSON type is read with
``schema_of_variant`` so that numbers, numeric strings, booleans, explicit
nulls and absent fields are told apart without any Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.sources.schemas import MODEL_INPUTS

REQUIRED_NUMBERS = MODEL_INPUTS[:4]
OPTIONAL_COUNTS = MODEL_INPUTS[4:]

_END = "end of ledgerlens text"
_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_TYPES = ("FLOAT", "DOUBLE")
DECIMAL_TEXT_RE = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*\z"
INTEGER_TEXT_RE = r"^\s*[+-]?[0-9]+\s*\z"


def parse_object(text: Column) -> Column:
    """The text parsed as JSON, or null when it is not exactly one JSON value.

    The JSON parser stops after the first value, so the text is read as the first
    of two elements: anything behind it breaks the array or adds to it.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    alone = (F.try_variant_get(both, "$[1]", "string") == _END) & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(both, "$[0]", "variant"))


def is_object(parsed: Column) -> Column:
    return F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))


def field(parsed: Column, name: str) -> Column:
    """The field as a variant: SQL null when absent, a variant null when JSON null."""
    return F.variant_get(parsed, f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    """JSON type of a variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, ..."""
    return F.schema_of_variant(value)


def is_json_number(value: Column) -> Column:
    t = json_type(value)
    return t.isin(*_INT_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL")


def _is_number_type(t: Column) -> Column:
    return t.isin(*_INT_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL")


def number_or_numeric_text(value: Column, t: Column | None = None) -> tuple[Column, Column]:
    """(ok, double value) for a required number: a JSON number, a string
    holding a decimal number, or a boolean (1 or 0). ``t`` is the value's JSON
    type when already computed."""
    t = json_type(value) if t is None else t
    text = F.try_variant_get(value, "$", "string")
    as_text = (t == "STRING") & text.rlike(DECIMAL_TEXT_RE)
    boolean = t == "BOOLEAN"
    ok = F.coalesce(_is_number_type(t) | as_text | boolean, F.lit(False))
    number = (F.when(_is_number_type(t), F.try_variant_get(value, "$", "double"))
              .when(as_text, F.trim(text).try_cast("double"))
              .when(boolean, F.when(F.try_variant_get(value, "$", "boolean"), 1.0)
                    .otherwise(0.0)))
    return ok, F.when(ok, number)


def whole_number(value: Column, t: Column | None = None) -> tuple[Column, Column]:
    """(ok, int value) for an optional count: absent gives 0; a JSON integer, a
    number with zero fraction, a string of digits with optional sign, or a
    boolean (1 or 0). JSON null and fractions fail."""
    t = json_type(value) if t is None else t
    as_double = F.try_variant_get(value, "$", "double")
    text = F.try_variant_get(value, "$", "string")
    numeric_whole = _is_number_type(t) & (as_double == F.floor(as_double))
    text_whole = (t == "STRING") & text.rlike(INTEGER_TEXT_RE)
    boolean = t == "BOOLEAN"
    number = (F.when(numeric_whole, as_double.try_cast("int"))
              .when(text_whole, F.trim(text).try_cast("int"))
              .when(boolean, F.when(F.try_variant_get(value, "$", "boolean"), 1).otherwise(0)))
    absent = value.isNull()
    ok = absent | F.coalesce((numeric_whole | text_whole | boolean) & number.isNotNull(),
                             F.lit(False))
    return ok, F.when(absent, F.lit(0)).when(ok, number)


def payload_checks(text: Column, parsed: Column | None = None,
                   fields: dict[str, tuple[Column, Column]] | None = None
                   ) -> tuple[Column, Column, dict[str, Column]]:
    """(``valid``, ``error``, raw values): whether every rule passes, the first
    failing rule (null when valid) and each input's value before the mask.

    ``valid`` is a plain conjunction that does not go through ``error``, so a
    filter on it stays small when the optimizer pushes it down.

    ``parsed`` is the text already parsed by ``parse_object`` and ``fields``
    maps each input to its (variant, JSON type) columns; pass them as projected
    columns so each is computed once per row and the generated code stays small.
    """
    parsed = parse_object(text) if parsed is None else parsed
    fields = fields or {n: (field(parsed, n), json_type(field(parsed, n))) for n in MODEL_INPUTS}
    checks, values = [], {}
    obj = is_object(parsed)
    for name in REQUIRED_NUMBERS:
        v, t = fields[name]
        ok, number = number_or_numeric_text(v, t)
        reason = (F.when(v.isNull(), F.lit(f"missing {name}"))
                  .when(F.is_variant_null(v), F.lit(f"null {name}"))
                  .otherwise(F.lit(f"not a number: {name}")))
        checks.append((ok, reason))
        values[name] = number.cast("double")
    for name in OPTIONAL_COUNTS:
        v, t = fields[name]
        ok, number = whole_number(v, t)
        reason = (F.when(F.is_variant_null(v), F.lit(f"null {name}"))
                  .otherwise(F.lit(f"not a whole number: {name}")))
        checks.append((ok, reason))
        values[name] = number.cast("int")
    error = F.when(~obj, F.when(F.coalesce(text, F.lit("")) == "", F.lit("empty payload"))
                   .otherwise(F.lit("not a JSON object")))
    valid = obj
    for ok, reason in checks:
        error = error.when(~ok, reason)
        valid = valid & ok
    return valid, error, values


def response_reason(status: Column, body: Column, parsed: Column | None = None) -> Column:
    """First failing check of a logged response, or null when it is correct.

    transport: no status; status: not 200; json: body not a JSON object;
    missing: no prediction field; type: prediction not a JSON number;
    value: prediction not 0 or 1.
    """
    parsed = parse_object(body) if parsed is None else parsed
    pred = field(parsed, "prediction")
    as_double = F.try_variant_get(pred, "$", "double")
    return (F.when(status.isNull(), F.lit("transport"))
            .when(status != 200, F.lit("status"))
            .when(~is_object(parsed), F.lit("json"))
            .when(pred.isNull(), F.lit("missing"))
            .when(~F.coalesce(is_json_number(pred), F.lit(False)), F.lit("type"))
            .when(~as_double.isin(0.0, 1.0), F.lit("value")))


def response_probability(body: Column, parsed: Column | None = None) -> Column:
    """The body's ``probability`` when it is a JSON number, else null."""
    p = field(parse_object(body) if parsed is None else parsed, "probability")
    return F.when(F.coalesce(is_json_number(p), F.lit(False)),
                  F.try_variant_get(p, "$", "double"))


def response_prediction(body: Column, parsed: Column | None = None) -> Column:
    pred = field(parse_object(body) if parsed is None else parsed, "prediction")
    return F.try_variant_get(pred, "$", "double").cast("int")
