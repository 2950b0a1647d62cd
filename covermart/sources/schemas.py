"""Declared schemas of the mart tables.

Instants are epoch milliseconds (``bigint``), money is ``decimal(18,2)``,
locators are opaque strings. The first column of each table is its key.
"""

from pyspark.sql import types as T

_S, _L, _B = T.StringType(), T.LongType(), T.BooleanType()
MONEY = T.DecimalType(18, 2)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


GRACE_PERIOD = _struct(("locator", _S), ("start_timestamp", _L), ("end_timestamp", _L),
                       ("settled_timestamp", _L))
PERIL = _struct(("locator", _S), ("name", _S))
PAYMENT = _struct(("posted_timestamp", _L), ("reverse_timestamp", _L))
CLAIM_VERSION = _struct(("id", _L), ("claim_status", _S), ("created_timestamp", _L),
                        ("incident_timestamp", _L), ("notification_timestamp", _L))

_VERSION_TIMES = (("start_timestamp", _L), ("end_timestamp", _L), ("created_timestamp", _L),
                  ("issued_timestamp", _L), ("replaced_timestamp", _L))

SCHEMAS: dict[str, T.StructType] = {
    "policy": _struct(
        ("locator", _S), ("policyholder_locator", _S), ("product_name", _S),
        ("payment_schedule_name", _S), ("currency", _S), ("created_timestamp", _L),
        ("issued_timestamp", _L), ("cancellation_timestamp", _L),
        ("policy_start_timestamp", _L), ("policy_end_timestamp", _L),
        ("grace_periods", T.ArrayType(GRACE_PERIOD))),
    "exposure": _struct(
        ("locator", _S), ("policy_locator", _S), ("name", _S), ("perils", T.ArrayType(PERIL))),
    "policy_characteristics": _struct(
        ("locator", _S), ("policy_locator", _S), *_VERSION_TIMES),
    "exposure_characteristics": _struct(
        ("locator", _S), ("exposure_locator", _S), ("policy_locator", _S), *_VERSION_TIMES),
    "peril_characteristics": _struct(
        ("locator", _S), ("peril_locator", _S), ("policy_locator", _S),
        ("policy_characteristics_locator", _S), ("exposure_characteristics_locator", _S),
        ("policy_modification_locator", _S), ("premium", MONEY), *_VERSION_TIMES),
    "characteristics_field": _struct(
        ("id", _L), ("level", _S), ("characteristics_locator", _S), ("parent_name", _S),
        ("parent_locator", _S), ("field_name", _S), ("field_value", _S), ("is_group", _B)),
    "policy_modification": _struct(
        ("locator", _S), ("policy_locator", _S), ("name", _S), ("type", _S),
        ("effective_timestamp", _L), ("issued_timestamp", _L)),
    "invoice": _struct(
        ("locator", _S), ("id", _L), ("policy_locator", _S), ("status", _S),
        ("settlement_status", _S), ("settlement_type", _S), ("created_timestamp", _L),
        ("updated_timestamp", _L), ("due_timestamp", _L), ("payments", T.ArrayType(PAYMENT))),
    "financial_transaction": _struct(
        ("id", _L), ("policy_locator", _S), ("invoice_locator", _S),
        ("policy_modification_locator", _S), ("peril_characteristics_locator", _S),
        ("type", _S), ("amount", MONEY), ("posted_timestamp", _L), ("start_timestamp", _L),
        ("end_timestamp", _L), ("peril_name", _S), ("tax_name", _S), ("fee_name", _S),
        ("commission_recipient", _S)),
    "claim": _struct(
        ("locator", _S), ("policy_locator", _S), ("product_name", _S),
        ("created_timestamp", _L), ("discarded", _B), ("versions", T.ArrayType(CLAIM_VERSION))),
    "sub_claim": _struct(
        ("locator", _S), ("claim_locator", _S), ("policy_locator", _S), ("peril_locator", _S),
        ("loss_reserve_id", _S), ("expense_reserve_id", _S), ("created_timestamp", _L)),
    "claim_payable": _struct(
        ("locator", _S), ("sub_claim_locator", _S), ("amount", MONEY), ("reserve_type", _S),
        ("recipient", _S), ("comment", _S), ("reversed_locator", _S), ("created_timestamp", _L)),
    "policyholder": _struct(
        ("locator", _S), ("first_name", _S), ("last_name", _S), ("birth_date", _S), ("email", _S),
        ("phone", _S), ("address", _S), ("segment", _S), ("created_timestamp", _L)),
    "reserve_revision": _struct(
        ("id", _L), ("reserve_id", _S), ("amount", MONEY), ("created_timestamp", _L)),
    "renewal_offer": _struct(
        ("locator", _S), ("policy_locator", _S), ("premium", MONEY), ("start_timestamp", _L),
        ("end_timestamp", _L), ("created_timestamp", _L), ("accepted_timestamp", _L)),
}

ALL_TABLES = tuple(SCHEMAS)
# Tables that a mart may lack. Loads and reference checks cover the others.
OPTIONAL_TABLES = ("policyholder", "reserve_revision", "renewal_offer")
TABLES = tuple(t for t in ALL_TABLES if t not in OPTIONAL_TABLES)

# Reference columns and the table each one names. ``peril_locator`` names an
# element of ``exposure.perils``; ``characteristics_locator`` names a version
# table chosen by the row's ``level``.
REFERENCES: dict[str, dict[str, str]] = {
    "policy": {},
    "exposure": {"policy_locator": "policy"},
    "policy_characteristics": {"policy_locator": "policy"},
    "exposure_characteristics": {"exposure_locator": "exposure", "policy_locator": "policy"},
    "peril_characteristics": {
        "peril_locator": "peril", "policy_locator": "policy",
        "policy_characteristics_locator": "policy_characteristics",
        "exposure_characteristics_locator": "exposure_characteristics",
        "policy_modification_locator": "policy_modification"},
    "characteristics_field": {"characteristics_locator": "characteristics"},
    "policy_modification": {"policy_locator": "policy"},
    "invoice": {"policy_locator": "policy"},
    "financial_transaction": {
        "policy_locator": "policy", "invoice_locator": "invoice",
        "policy_modification_locator": "policy_modification",
        "peril_characteristics_locator": "peril_characteristics"},
    "claim": {"policy_locator": "policy"},
    "sub_claim": {"claim_locator": "claim", "policy_locator": "policy", "peril_locator": "peril"},
    "claim_payable": {"sub_claim_locator": "sub_claim", "reversed_locator": "claim_payable"},
}

# Field levels and the version table a ``characteristics_locator`` of that level names.
LEVEL_TABLES = {"policy": "policy_characteristics", "exposure": "exposure_characteristics",
                "peril": "peril_characteristics"}
