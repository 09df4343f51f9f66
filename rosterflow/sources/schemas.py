"""Fixed schemas of the source tables.

Every job reads its inputs under these schemas; a file whose columns or
types differ is rejected by :func:`rosterflow.sources.tables.scan_table`.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "person_names": _schema(
        ("person_id", _L), ("public_id", _S), ("last_name", _S), ("first_name", _S),
        ("middle_name", _S), ("change_ind", _S), ("activity_ts", _TS),
    ),
    "person_details": _schema(
        ("person_id", _L), ("net_id", _S), ("preferred_first_name", _S), ("sex", _S),
        ("birth_date", _D), ("ethnicity_code", _S), ("employee_status", _S),
    ),
    "job_records": _schema(
        ("person_id", _L), ("position", _S), ("suffix", _S), ("effective_ts", _TS),
        ("status", _S), ("title", _S), ("org_code", _S), ("employee_class", _S),
        ("activity_ts", _TS),
    ),
    "job_contracts": _schema(
        ("person_id", _L), ("position", _S), ("suffix", _S), ("contract_type", _S),
        ("begin_ts", _TS), ("end_ts", _TS),
    ),
    "student_records": _schema(
        ("person_id", _L), ("term_eff", _S), ("status", _S), ("college", _S),
        ("expected_grad_date", _D), ("activity_ts", _TS),
    ),
    "registrations": _schema(
        ("person_id", _L), ("term", _S), ("crn", _S), ("status", _S),
        ("status_ts", _TS), ("credit_hours", T.DoubleType()),
    ),
    "curricula": _schema(
        ("person_id", _L), ("seq", _I), ("program", _S), ("status", _S), ("activity_ts", _TS),
    ),
    "contact_points": _schema(
        ("person_id", _L), ("channel", _S), ("type_code", _S), ("status", _S),
        ("preferred_ind", _S), ("email_address", _S), ("area", _S), ("number", _S),
        ("address_type", _S), ("address_seq", _I), ("primary_ind", _S), ("activity_ts", _TS),
    ),
    "postal_addresses": _schema(
        ("person_id", _L), ("address_type", _S), ("seq", _I), ("status", _S),
        ("line1", _S), ("line2", _S), ("city", _S), ("state", _S), ("postal", _S),
        ("nation", _S), ("activity_ts", _TS),
    ),
    "emergency_contacts": _schema(
        ("person_id", _L), ("priority", _I), ("last_name", _S), ("first_name", _S),
        ("area", _S), ("number", _S), ("relation", _S),
    ),
    "code_values": _schema(
        ("code_type", _S), ("code", _S), ("description", _S), ("valid_from", _TS), ("valid_to", _TS),
    ),
    "auth_calls": _schema(
        ("call_id", _L), ("call_ts", _TS), ("call_kind", _S), ("state_code", _S), ("access_token", _S),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SCHEMAS)
