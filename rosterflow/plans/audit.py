"""Load checks and data-quality audits of the source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.operators.components import smallest_reachable
from rosterflow.plans.common import DEFAULT_AS_OF, codes, ts_lit
from rosterflow.sources.schemas import SCHEMAS, SOURCE_TABLES
from rosterflow.sources.tables import Sources


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Typed slots of the unpivoted value: each column lands in the slot of its type, so values are
# compared as their own type, never through a text rendering.
_SLOTS = {"s": T.StringType(), "l": T.LongType(), "d": T.DoubleType(), "t": T.TimestampNTZType(), "dt": T.DateType()}


def _slot_of(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return "s"
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "l"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return "d"
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return "t"
    if isinstance(dtype, T.DateType):
        return "dt"
    raise TypeError(f"no profile slot for {dtype}")


VALUE_SLOTS = list(_SLOTS)


def table_cells(df: DataFrame, name: str) -> DataFrame:
    """The rows of the source table ``name``, one row per column: ``table_name, column_name`` and the value in its slot."""
    cells = []
    for f in SCHEMAS[name].fields:
        slot = _slot_of(f.dataType)
        cells.append(F.struct(F.lit(f.name).alias("column_name"),
                              *[(F.col(f.name).cast(t) if k == slot else F.lit(None).cast(t)).alias(k) for k, t in _SLOTS.items()]))
    return df.select(F.lit(name).alias("table_name"), F.explode(F.array(*cells)).alias("c")).select("table_name", "c.*")


def missing_value() -> Column:
    """Whether a cell is NULL, whatever its slot."""
    return reduce(lambda a, b: a & b, [F.col(v).isNull() for v in VALUE_SLOTS])


def blank_value() -> Column:
    """Whether a cell is text that is empty or only spaces."""
    return F.col("s").isNotNull() & (F.btrim(F.col("s"), F.lit(" ")) == "")


def for_every_column(stats: DataFrame, counts: list[str]) -> DataFrame:
    """``stats`` with a row for every documented column, also of an empty table; missing counts are 0."""
    spine = stats.sparkSession.createDataFrame([(n, f.name) for n in SOURCE_TABLES for f in SCHEMAS[n].fields],
                                               "table_name string, column_name string")
    return (spine.join(stats, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]))


def source_profile(src: Sources) -> DataFrame:
    """Per table and column: rows, NULLs, blank strings and distinct non-NULL values.

    Every table is scanned once under its fixed schema (a changed file
    fails) and unpivoted to one row per (column, value); all tables then go
    through one aggregation by (table, column, value), combined map-side,
    and one small roll-up per column.
    """
    src.check_every_part()
    cells = _union_all([table_cells(src.table(name), name) for name in SOURCE_TABLES])
    per_value = cells.groupBy("table_name", "column_name", *VALUE_SLOTS).agg(F.count(F.lit(1)).alias("_c"))
    all_null, blank = missing_value(), blank_value()
    stats = (per_value.groupBy("table_name", "column_name")
             .agg(F.sum("_c").alias("n_rows"), F.sum(F.when(all_null, F.col("_c")).otherwise(0)).alias("nulls"),
                  F.sum(F.when(blank, F.col("_c")).otherwise(0)).alias("blanks"),
                  F.count(F.when(~all_null, 1)).alias("n_distinct")))
    return for_every_column(stats, ["n_rows", "nulls", "blanks", "n_distinct"])


ID_COLUMNS = ("person_id", "call_id")


def duplicate_row_report(src: Sources) -> DataFrame:
    """Per table: rows, distinct whole rows, duplicates, and ids occurring in more than one row.

    One aggregation chain per table: whole rows are grouped (NULLs compare
    equal) with map-side combining, then, for tables keyed by an id, the
    row groups are rolled up per id, and finally to one row.
    """
    parts = []
    for name in SOURCE_TABLES:
        df = src.table(name)
        first = df.columns[0]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        if first in ID_COLUMNS:
            per_id = groups.groupBy(first).agg(F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_d"))
            row = per_id.agg(F.sum("_n").alias("n_rows"), F.sum("_d").alias("distinct_rows"),
                             F.count(F.when(F.col("_n") > 1, 1)).alias("keys_repeated"))
        else:
            row = groups.agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("distinct_rows"),
                             F.lit(0).cast("long").alias("keys_repeated"))
        row = row.select(F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
                         F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
                         F.col("keys_repeated").cast("long").alias("keys_repeated"))
        parts.append(row.select(F.lit(name).alias("table_name"), "n_rows", "distinct_rows",
                                (F.col("n_rows") - F.col("distinct_rows")).alias("duplicate_rows"), "keys_repeated"))
    return _union_all(parts)


def duplicate_net_ids(src: Sources) -> DataFrame:
    """Sign-on ids held by two or more persons (compared exactly)."""
    d = src.person_details.where(F.col("net_id").isNotNull() & (F.col("net_id") != ""))
    return (d.groupBy("net_id").agg(F.countDistinct("person_id").alias("n_persons"))
            .where(F.col("n_persons") >= 2))


def public_id_crosswalk(src: Sources) -> DataFrame:
    """Every public id ever recorded for a person mapped to the person's current public id(s)."""
    names = src.person_names
    any_ids = names.select(F.col("public_id").alias("any_public_id"), "person_id").distinct()
    current = (names.where(F.nullif("change_ind", F.lit("")).isNull())
               .select("person_id", F.col("public_id").alias("current_public_id")).distinct())
    return any_ids.join(current, "person_id", "inner").select("any_public_id", "person_id", "current_public_id")


def org_titles_as_of(src: Sources, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Organisation unit titles valid at ``as_of``; overlapping versions give several rows."""
    t = ts_lit(as_of)
    return (codes(src, "ORG").where((F.col("valid_from") <= t) & (t < F.col("valid_to")))
            .select(F.col("code").alias("org_code"), F.col("description").alias("department")))


def org_version_overlaps(src: Sources) -> DataFrame:
    """Pairs of versions of one organisation unit whose half-open validity intervals overlap.

    The code table is fixed-size, and the pairs are formed only within one
    code, so this self-join stays small however the histories grow.
    """
    # An empty interval holds no instant, so it overlaps nothing.
    o = (codes(src, "ORG").where(F.col("valid_from") < F.col("valid_to"))
         .select(F.col("code").alias("org_code"), "valid_from", "valid_to", "description"))
    a, b = o.alias("a"), o.alias("b")

    def earlier(x: str, y: str):
        fx, fy = F.col(f"{x}.valid_from"), F.col(f"{y}.valid_from")
        tx, ty = F.col(f"{x}.valid_to"), F.col(f"{y}.valid_to")
        dx, dy = F.col(f"{x}.description"), F.col(f"{y}.description")
        d_less = (dx.isNotNull() & dy.isNull()) | (dx < dy)
        return (fx < fy) | ((fx == fy) & (tx < ty)) | ((fx == fy) & (tx == ty) & d_less)

    pairs = a.join(b, (F.col("a.org_code") == F.col("b.org_code")) & earlier("a", "b")
                   & (F.col("a.valid_from") < F.col("b.valid_to")) & (F.col("b.valid_from") < F.col("a.valid_to")))
    return pairs.select(F.col("a.org_code").alias("org_code"),
                        F.col("a.valid_from").alias("first_from"), F.col("a.valid_to").alias("first_to"),
                        F.col("b.valid_from").alias("second_from"), F.col("b.valid_to").alias("second_to"))


def contact_point_quality(src: Sources) -> DataFrame:
    """Per person, contact values the feeds pass through unchanged but receivers may reject.

    ``bad_numbers``: phone numbers present but not exactly seven digits
    (dashed or short); ``padded_emails``: addresses with leading or trailing
    spaces; ``upper_case_emails``: addresses with an ASCII capital letter.
    Only persons with at least one such value appear.
    """
    cp = src.contact_points
    phone = F.col("channel") == "PHONE"
    email = F.col("channel") == "EMAIL"
    addr = F.col("email_address")
    out = cp.groupBy("person_id").agg(
        F.count(F.when(phone & F.col("number").isNotNull() & ~F.col("number").rlike("^[0-9]{7}$"), 1))
        .alias("bad_numbers"),
        F.count(F.when(email & addr.isNotNull() & (addr != F.btrim(addr, F.lit(" "))), 1)).alias("padded_emails"),
        F.count(F.when(email & addr.rlike("[A-Z]"), 1)).alias("upper_case_emails"))
    return out.where((F.col("bad_numbers") + F.col("padded_emails") + F.col("upper_case_emails")) > 0)


def person_duplicate_groups(src: Sources) -> DataFrame:
    """Persons who share a sign-on id, a public id or an email address, directly or through others.

    ``group_id`` is the smallest person id of the group.  Each shared value
    links its persons to the smallest of them, never all to each other.
    """
    def shared(rows: DataFrame, kind: str, value: Column) -> DataFrame:
        return rows.select("person_id", F.lit(kind).alias("kind"), value.alias("value")).where(F.col("value") != "")

    emails = src.contact_points.where(F.col("channel") == "EMAIL")
    values = (shared(src.person_details, "net_id", F.col("net_id"))
              .unionByName(shared(src.person_names, "public_id", F.col("public_id")))
              .unionByName(shared(emails, "email", F.lower(F.trim("email_address")))).distinct())
    first = values.groupBy("kind", "value").agg(F.min("person_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = values.join(first, ["kind", "value"]).select(F.col("person_id").alias("a"), "b")
    found = smallest_reachable(links)
    members = found.unionByName(found.select(F.col("smallest").alias("node"), "smallest").distinct())
    sizes = found.groupBy("smallest").agg((F.count(F.lit(1)) + 1).alias("group_size"))
    return members.join(sizes, "smallest").select(F.col("node").alias("person_id"), F.col("smallest").alias("group_id"), "group_size")


# What refers to what: (table, its columns, target table, the target's columns, type of code).
_PERSON_TABLES = ("person_details", "job_records", "job_contracts", "student_records", "registrations", "curricula", "contact_points",
                  "postal_addresses", "emergency_contacts")
REFERENCES = (
    *[(table, ("person_id",), "person_names", ("person_id",), None) for table in _PERSON_TABLES],
    ("job_contracts", ("person_id", "position", "suffix"), "job_records", ("person_id", "position", "suffix"), None),
    ("contact_points", ("person_id", "address_type", "address_seq"), "postal_addresses", ("person_id", "address_type", "seq"), None),
    ("job_records", ("org_code",), "code_values", ("code",), "ORG"),
    ("person_details", ("ethnicity_code",), "code_values", ("code",), "ETHN"),
    ("curricula", ("program",), "code_values", ("code",), "PROGRAM"),
    ("student_records", ("term_eff",), "code_values", ("code",), "TERM"),
    ("registrations", ("term",), "code_values", ("code",), "TERM"),
)


def broken_references(src: Sources) -> DataFrame:
    """Ids and codes without a target row, with the number of rows that hold them.

    Every table is scanned once.  References and targets meet in one
    aggregation by value, combined map-side, which counts the rows of each
    reference and notes whether a target holds the value.  So neither a join
    nor a person with very many rows is a bottleneck.
    """
    cells: dict[str, list[Column]] = {}

    def add(table: str, columns: tuple[str, ...], target: str, code_type: str | None, reference: int | None) -> None:
        """Note that ``columns`` of ``table`` hold values of ``target``; a target's own cells have no ``reference``."""
        parts = F.array(*[F.col(c).cast("string") for c in columns])
        cell = F.struct(F.lit(f"{target} {code_type or len(columns)}").alias("target"), parts.alias("parts"), F.lit(reference).cast("int").alias("reference"))
        if reference is None and code_type:
            cell = F.when(F.col("code_type") == code_type, cell)
        cells.setdefault(table, []).append(cell)

    for i, (table, columns, target, _, code_type) in enumerate(REFERENCES):
        add(table, columns, target, code_type, i)
    for target, columns, code_type in dict.fromkeys(r[2:] for r in REFERENCES):
        add(target, columns, target, code_type, None)

    rows = _union_all([src.table(table).select(F.explode(F.array(*found)).alias("c")).where("c IS NOT NULL").select("c.*")
                       for table, found in cells.items()])
    whole = F.forall("parts", lambda part: part.isNotNull() & (part != ""))
    counts = [F.count_if(F.col("reference") == i).alias(f"n{i}") for i in range(len(REFERENCES))]
    per_value = rows.where(whole).groupBy("target", "parts").agg(F.bool_or(F.col("reference").isNull()).alias("held"), *counts)
    named = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(",".join(columns)).alias("reference"), F.col(f"n{i}").alias("n_rows"))
                      for i, (table, columns, *_) in enumerate(REFERENCES)])
    return (per_value.where("NOT held").select("parts", F.explode(named).alias("r")).where("r.n_rows > 0")
            .select("r.table_name", "r.reference", F.array_join("parts", "/").alias("missing_value"), "r.n_rows"))
