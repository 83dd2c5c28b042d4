"""Decoding payload columns into typed product rows.

Two decoders share the same field classification:

* ``decode_strict`` (the job profile): all-or-nothing per record, one code,
  the first that applies of malformed_json, missing_field, wrong_type,
  bad_timestamp.
* ``check_contract`` (the boundary profile): every failing field is listed,
  values are coerced (numeric strings, zone-less and Unix-seconds instants).

Both end in ``barrier``: a one-row generator that keeps Catalyst from copying
the JSON parse into filters pushed down from later steps, so each payload is
parsed exactly once per scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractflow.functions import instants
from contractflow.functions import json as J
from contractflow.products import Field

# Numeric text the boundary profile coerces: sign, digits, fraction, exponent.
NUMERIC_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

MALFORMED = "malformed_json"
MISSING = "missing_field"
WRONG_TYPE = "wrong_type"
BAD_TIMESTAMP = "bad_timestamp"


def barrier(df: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
    """Re-emit every row through ``inline(array(struct(...)))``.

    Filters above a generator on its outputs are not pushed below it, so the
    expressions computed before the barrier are evaluated once.
    ``passthrough`` columns stay outside the generator, keeping their
    identity and hence any partitioning on them.
    """
    inner = [c for c in df.columns if c not in passthrough]
    return df.select(*passthrough, F.inline(F.array(F.struct(*[F.col(c) for c in inner]))))


def _schemas_frame(records: DataFrame, fields: Sequence[Field], keep: Sequence[str], value_col: str):
    """Per field: the variant ``_f<i>`` and its variant type ``_s<i>``, each computed once."""
    n = range(len(fields))
    with_record = J.with_parsed_object(records, value_col, "_rec", keep)
    with_fields = with_record.select(
        *keep,
        F.col("_rec").isNull().alias("_malformed"),
        *[J.get_field(F.col("_rec"), f.name).alias(f"_f{i}") for i, f in enumerate(fields)],
    )
    return with_fields.select(
        *keep, "_malformed", *[F.col(f"_f{i}") for i in n],
        *[F.schema_of_variant(F.col(f"_f{i}")).alias(f"_s{i}") for i in n],
    )


def _fields_frame(records: DataFrame, fields: Sequence[Field], keep: Sequence[str], value_col: str):
    """Per field: the variant ``_f<i>`` and its JSON kind ``_k<i>``, each computed once."""
    n = range(len(fields))
    return _schemas_frame(records, fields, keep, value_col).select(
        *keep, "_malformed", *[F.col(f"_f{i}") for i in n],
        *[J.json_kind(F.col(f"_f{i}"), F.col(f"_s{i}")).alias(f"_k{i}") for i in n],
    )


def decode_strict(
    records: DataFrame,
    fields: Sequence[Field],
    keep: Sequence[str] = ("partition", "offset"),
    value_col: str = "value",
) -> DataFrame:
    """Typed fields plus ``code`` (null when the record decodes).

    A string field must be a JSON string, a number field a JSON number, and a
    date-time field an ISO-8601 string with a zone naming a real instant.
    Fields are null whenever ``code`` is set.
    """
    keep = list(keep)
    n = range(len(fields))
    df = _schemas_frame(records, fields, keep, value_col)
    missing = [F.col(f"_f{i}").isNull() for i, f in enumerate(fields) if f.required]
    typed = [J.is_number(F.col(f"_s{i}")) if f.type == "number" else F.col(f"_s{i}") == J.STRING_TYPE for i, f in enumerate(fields)]
    wrong = [F.col(f"_f{i}").isNotNull() & ~typed[i] for i in n]
    first = F.when(F.col("_malformed"), F.lit(MALFORMED)).when(_any(missing), F.lit(MISSING)).when(_any(wrong), F.lit(WRONG_TYPE))
    read = df.select(*keep, *[F.col(f"_f{i}") for i in n], first.alias("_code")).select(
        *keep,
        "_code",
        *[
            F.when(F.col("_code").isNull(), (J.as_double if f.type == "number" else J.as_string)(F.col(f"_f{i}"))).alias(f"_v{i}")
            for i, f in enumerate(fields)
        ],
    )
    instant = {i for i, f in enumerate(fields) if f.type == "date-time"}
    parsed = read.select(
        *keep,
        "_code",
        *[
            (instants.parse_instant(F.col(f"_v{i}"), zone_required=True) if i in instant else F.col(f"_v{i}")).alias(f.name)
            for i, f in enumerate(fields)
        ],
        *[F.col(f"_v{i}").isNotNull().alias(f"_text{i}") for i in instant],
    )
    bad_ts = [F.col(f"_text{i}") & F.col(fields[i].name).isNull() for i in instant]
    code = F.coalesce("_code", F.when(_any(bad_ts), F.lit(BAD_TIMESTAMP)))
    out = parsed.select(*keep, *[F.col(f.name) for f in fields], code.alias("code")).select(
        *keep,
        *[F.when(F.col("code").isNull(), F.col(f.name)).alias(f.name) for f in fields],
        "code",
    )
    return barrier(out, keep)


FieldRule = tuple[Callable[[Column], Column], str]


def check_contract(
    records: DataFrame,
    fields: Sequence[Field],
    rules: dict[str, FieldRule],
    normalize: dict[str, Callable[[Column], Column]] | None = None,
    keep: Sequence[str] = ("partition", "offset"),
    value_col: str = "value",
) -> DataFrame:
    """Coerced fields plus ``errors``: one code per failing field, in field order.

    ``rules`` maps a field to ``(fails, code)``: a predicate on the coerced
    value and the code it reports.  ``normalize`` maps a field to the value
    returned for it once it passes (for example upper-casing).
    """
    keep = list(keep)
    normalize = normalize or {}
    df = _fields_frame(records, fields, keep, value_col)
    n = range(len(fields))
    coerced, type_ok = [], []
    for i, f in enumerate(fields):
        v, k = F.col(f"_f{i}"), F.col(f"_k{i}")
        if f.type == "number":
            text = J.as_string(v)
            numeric_text = (k == J.STRING) & text.rlike(NUMERIC_TEXT)
            coerced.append(F.when(k == J.NUMBER, J.as_double(v)).when(numeric_text, text.try_cast("double")))
            type_ok.append((k == J.NUMBER) | numeric_text)
        elif f.type == "date-time":
            coerced.append(
                F.when(k == J.STRING, instants.parse_instant(J.as_string(v), zone_required=False)).when(
                    k == J.NUMBER, instants.instant_from_epoch_seconds(J.as_double(v))
                )
            )
            type_ok.append(k.isin(J.STRING, J.NUMBER))
        else:
            coerced.append(F.when(k == J.STRING, J.as_string(v)))
            type_ok.append(k == J.STRING)
    values = df.select(
        *keep,
        "_malformed",
        *[F.col(f"_k{i}") for i in n],
        *[c.alias(f"_c{i}") for i, c in zip(n, coerced)],
        *[t.alias(f"_ok{i}") for i, t in zip(n, type_ok)],
    )
    codes = []
    for i, f in enumerate(fields):
        k, value = F.col(f"_k{i}"), F.col(f"_c{i}")
        code = F.when(k == J.ABSENT, F.lit(MISSING) if f.required else F.lit(None)).when(
            ~F.col(f"_ok{i}"), F.lit(WRONG_TYPE)
        )
        if f.type == "date-time":
            code = code.when(value.isNull(), F.lit(BAD_TIMESTAMP))
        if f.name in rules:
            fails, rule_code = rules[f.name]
            code = code.when(fails(value), F.lit(rule_code))
        codes.append(code.alias(f"_e{i}"))
    checked = values.select(*keep, "_malformed", *[F.col(f"_c{i}") for i in n], *codes)
    errors = F.when(F.col("_malformed"), F.array(F.lit(MALFORMED))).otherwise(
        F.array_compact(F.array(*[F.col(f"_e{i}") for i in n]))
    )
    outs = []
    for i, f in enumerate(fields):
        ok = ~F.col("_malformed") & F.col(f"_e{i}").isNull()
        value = F.col(f"_c{i}")
        if f.name in normalize:
            value = normalize[f.name](value)
        outs.append(F.when(ok, value).alias(f.name))
    return barrier(checked.select(*keep, *outs, errors.alias("errors")), keep)


def _any(preds: list[Column]) -> Column:
    if not preds:
        return F.lit(False)
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out

