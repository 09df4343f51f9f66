"""Student roster and the quoted comma-separated student feed.

The roster holds active students in allow-listed programmes for a term:
their current curriculum, latest term record, identity fields, and best
contact details, fanned out over their active preferred email addresses.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.columns import clean_field, day_text, format_phone, normalize_email, year_label
from rosterflow.operators.changes import line_changes, value_set_changes
from rosterflow.operators.combine import columns_by_type
from rosterflow.operators.filters import current_rows, keep_codes, valid_at
from rosterflow.operators.temporal import latest_composite, latest_from, latest_per_key
from rosterflow.plans.common import (DEFAULT_AS_OF, DEFAULT_TERM, codes, ethnicity_codes, program_codes,
                                     programs_ending_in, ts_lit)
from rosterflow.plans.staff import staff_extract_table
from rosterflow.sources.sinks import Run, read_table, write_feed
from rosterflow.sources.tables import Sources, blank_to_null

# Street text used when a student has no local, mailing or permanent address.
NO_ADDRESS = "No LL, MA, or PM address in Banner"
# Address types tried in order for the student mailing address.
MAILING_FALLBACK = ("LL", "MA", "PM")

ROSTER_COLUMNS = ["person_id", "public_id", "first_name", "last_name", "sex", "birth_date", "ethnicity", "net_id",
                  "email", "secondary_email", "cell_phone", "phone", "grad_year", "program", "program_description",
                  "street1", "city", "state", "postal"]

# Header labels of the student feed, in field order.
STUDENT_FEED_LABELS = ["BSUID", "First Name", "Last Name", "Gender", "Date Of Birth", "Race", "SSO ID",
                       "Primary Email Address", "Secondary Email", "Cell Phone", "Phone", "Grad Year",
                       "CORE Program", "Program Desc", "Primary Address Address1", "Primary Address Address2",
                       "Primary Address City", "Primary Address State", "Primary Address Zip"]
STUDENT_FEED_HEADER = ",".join(f'"{label}"' for label in STUDENT_FEED_LABELS)


def _programs(src: Sources, programs) -> DataFrame | list[str]:
    return programs_ending_in(src) if programs is None else programs


def student_current_curriculum(src: Sources, programs=None, text_key: bool = False) -> DataFrame:
    """Curricula matching the person's greatest active allow-listed (day, sequence), any status.

    The sequence compares as a number (10 beats 9).  ``text_key=True``
    compares the ISO day and the sequence joined as text instead, as a
    system that concatenates them would (then 9 beats 10).
    """
    cur = (src.curricula.select("person_id", "program", "seq", "status", "activity_ts")
           .withColumn("activity_day", F.to_date("activity_ts")))
    cur = keep_codes(cur, "program", _programs(src, programs))
    if text_key:
        cur = cur.withColumn("_text_key", F.concat(F.date_format("activity_day", "yyyy-MM-dd"),
                                                   F.col("seq").cast("string")))
        parts = ["_text_key"]
    else:
        parts = ["activity_day", "seq"]
    rows = latest_composite(cur, "person_id", parts, eligible=F.col("status") == "ACTIVE")
    return rows.select("person_id", "program", "seq", "activity_day").distinct()


def student_latest_record(src: Sources, term: str = DEFAULT_TERM) -> DataFrame:
    """The rows at each person's greatest term at or after ``term``, kept only if active."""
    rec = src.student_records.select("person_id", "term_eff", "status", "college", "expected_grad_date").distinct()
    top = latest_from(rec, "person_id", "term_eff", term, then=F.col("status") == "AS")
    return top.select("person_id", "term_eff", "college", "expected_grad_date").distinct()


def student_required_profile(src: Sources) -> DataFrame:
    """Current name, details and known ethnicity; the preferred first name wins unless NULL or empty."""
    names = current_rows(src.person_names, "change_ind").select("person_id", "public_id", "first_name", "last_name")
    details = src.person_details.select("person_id", "net_id", "preferred_first_name", "sex", "birth_date",
                                        "ethnicity_code")
    pref = F.col("preferred_first_name")
    return (names.join(details, "person_id", "inner")
            .join(ethnicity_codes(src), "ethnicity_code", "inner")
            .select("person_id", "public_id",
                    F.when(pref.isNull() | (pref == ""), F.col("first_name")).otherwise(pref).alias("first_name"),
                    "last_name", "sex", "birth_date", "ethnicity", "net_id")
            .distinct())


def _emails(src: Sources) -> DataFrame:
    return src.contact_points.where(F.col("channel") == "EMAIL").select(
        "person_id", "type_code", "status", "preferred_ind", "email_address", "activity_ts")


def student_primary_emails(src: Sources) -> DataFrame:
    """Every active preferred address per person, lower-cased."""
    e = _emails(src).where((F.col("status") == "A") & (F.col("preferred_ind") == "Y"))
    return e.select("person_id", normalize_email("email_address").alias("email")).distinct()


def _latest_first(ts: Column, value: Column) -> Column:
    """Ordering key for ``min_by``: undated first, then latest, then the smallest value (NULL last)."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1900-01-01 00:00:00").cast("timestamp_ntz"), ts)
    return F.struct(ts.isNotNull().alias("a"), (-micros).alias("b"), value.isNull().alias("c"), value.alias("d"))


def best_contacts(src: Sources) -> DataFrame:
    """Per person: the latest active admissions email and the latest active main phone and cell phone.

    One scan and one aggregation (``min_by`` over an ordering key, combined
    map-side) picks all three; ``has_*`` tells whether a candidate existed,
    since a picked value may itself be NULL.
    """
    cp = src.contact_points.select("person_id", "channel", "type_code", "status", "email_address", "area", "number",
                                   "activity_ts")
    adms = (F.col("channel") == "EMAIL") & (F.col("type_code") == "ADMS") & (F.col("status") == "A")
    phone = (F.col("channel") == "PHONE") & F.col("status").isNull()
    ma, cel = phone & (F.col("type_code") == "MA"), phone & (F.col("type_code") == "CEL")
    rows = (cp.where(adms | ma | cel)
            .withColumn("_value", F.when(adms, normalize_email("email_address"))
                        .otherwise(format_phone("area", "number"))))
    key = _latest_first(F.col("activity_ts"), F.col("_value"))

    def pick(cond: Column, name: str) -> list[Column]:
        return [F.min_by(F.col("_value"), F.when(cond, key)).alias(name),
                F.max(cond).alias(f"has_{name}")]

    return rows.groupBy("person_id").agg(*pick(adms, "secondary_email"), *pick(ma, "phone"),
                                         *pick(cel, "cell_phone"))


def student_secondary_email(src: Sources) -> DataFrame:
    """The most recent active admissions address (an undated row counts as latest)."""
    return best_contacts(src).where(F.col("has_secondary_email")).select("person_id", "secondary_email")


def student_phones(src: Sources) -> DataFrame:
    """Latest active main phone and cell phone per person, formatted ``area-ddd-dddd`` or ``N/A``."""
    return (best_contacts(src).where(F.col("has_phone") | F.col("has_cell_phone"))
            .select("person_id", "phone", "cell_phone"))


ADDRESS_COLUMNS = ["person_id", "address_type", "seq", "line1", "line2", "city", "state", "postal", "nation"]


def current_addresses_from(rows: DataFrame) -> DataFrame:
    """Per (person, address type), the active row with the greatest sequence."""
    active = rows.where(F.nullif(F.col("status"), F.lit("")).isNull() & F.col("seq").isNotNull())
    top = latest_per_key(active, ["person_id", "address_type"], [F.col("seq").desc()])
    return top.select(*ADDRESS_COLUMNS)


def current_addresses(src: Sources) -> DataFrame:
    """Current address per person and address type; values as stored."""
    return current_addresses_from(src.postal_addresses)


def student_mailing_address(src: Sources) -> DataFrame:
    """Mailing address falling back column by column through LL, MA and PM current addresses."""
    cur = current_addresses(src).select("person_id", "address_type",
                                        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in ("line1", "city", "state",
                                                                                           "postal")])
    wide = columns_by_type(cur, "person_id", "address_type", MAILING_FALLBACK, ["line1", "city", "state", "postal"])

    def first(col: str) -> list[Column]:
        return [F.col(f"{col}_{t}") for t in MAILING_FALLBACK]

    return wide.select("person_id",
                       F.coalesce(*first("line1"), F.lit(NO_ADDRESS)).alias("street1"),
                       F.coalesce(*first("city")).alias("city"),
                       F.coalesce(*first("state")).alias("state"),
                       F.coalesce(*first("postal")).alias("postal"))


def student_table_maintain(src: Sources, term: str = DEFAULT_TERM, programs=None, text_order: bool = False) -> DataFrame:
    """The student roster for ``term``; ``text_order`` ranks curricula by day and sequence joined as text.

    All person-level parts join on person_id, so after the first exchange
    the accumulated side stays hash-partitioned by person and the later
    joins only shuffle the smaller side.  Code tables are broadcast by
    adaptive execution once their size is known.
    """
    cur = student_current_curriculum(src, programs, text_order).select("person_id", "program")
    rec = student_latest_record(src, term).select("person_id", "expected_grad_date")
    base = (cur.join(rec, "person_id", "inner")
            .join(student_required_profile(src), "person_id", "inner")
            .join(program_codes(src), "program", "inner"))
    contacts = best_contacts(src).select("person_id", "secondary_email", "phone", "cell_phone")
    full = (base.join(student_primary_emails(src), "person_id", "left")
            .join(contacts, "person_id", "left")
            .join(student_mailing_address(src), "person_id", "left"))
    return full.select(
        "person_id", "public_id", "first_name", "last_name", "sex", "birth_date", "ethnicity", "net_id",
        "email", "secondary_email",
        F.coalesce("cell_phone", F.lit("N/A")).alias("cell_phone"),
        F.coalesce("phone", F.lit("N/A")).alias("phone"),
        year_label("expected_grad_date").alias("grad_year"),
        "program", "program_description",
        F.coalesce("street1", F.lit(NO_ADDRESS)).alias("street1"),
        "city", "state", "postal").distinct()


NO_SINGLE_TERM = "no single term contains the cut-off"


class TermResolutionError(RuntimeError):
    """No single term contains the cut-off."""


def current_term_at(src: Sources, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row: the TERM code whose ``[valid_from, valid_to)`` contains ``as_of``; fails otherwise."""
    terms = codes(src, "TERM").where(valid_at("valid_from", "valid_to", ts_lit(as_of)))
    agg = terms.agg(F.count(F.lit(1)).alias("_n"), F.max("code").alias("_code"))
    # The check is a filter, so it also runs when no column is read, as in a count.
    single = F.when(F.col("_n") == 1, F.lit(True)).otherwise(F.raise_error(F.lit(NO_SINGLE_TERM)).cast("boolean"))
    return agg.where(single).select(F.col("_code").alias("term"))


def resolve_term(src: Sources, term: str | None = None, as_of: str = DEFAULT_AS_OF) -> str:
    """The given term, or the one current at ``as_of`` (one small aggregate, read once per run)."""
    if term is not None:
        return term
    try:
        return current_term_at(src, as_of).collect()[0]["term"]
    except PySparkException as exc:
        if NO_SINGLE_TERM not in str(exc):
            raise
        raise TermResolutionError(f"no single term contains {as_of}") from exc


def student_tables_current_term(src: Sources, term: str | None = None, as_of: str = DEFAULT_AS_OF,
                                programs=None) -> DataFrame:
    """The student roster for the given term, or for the term current at ``as_of``."""
    return student_table_maintain(src, resolve_term(src, term, as_of), programs)


# Fields whose NULL is written as the text ``null`` in the feed.
NULL_TOKEN_FIELDS = ("secondary_email", "cell_phone", "phone", "grad_year", "program_description", "street2")
FEED_FIELDS = ["public_id", "first_name", "last_name", "sex", "birth_date", "ethnicity", "net_id", "email",
               "secondary_email", "cell_phone", "phone", "grad_year", "program", "program_description",
               "street1", "street2", "city", "state", "postal"]


def student_feed_line(birth_format: str = "yyyy-MM-dd", escape: bool = False) -> Column:
    """The 19 quoted, trimmed, comma-joined fields of a roster row.

    Commas become spaces in the two names; some fields write NULL as the
    token ``null``; trimming happens last.  Quotes inside values are kept
    as they are unless ``escape`` doubles them.
    """
    parts = []
    for f in FEED_FIELDS:
        if f == "street2":
            value: Column = F.lit(None).cast("string")
        elif f == "birth_date":
            value = day_text("birth_date", birth_format)
        else:
            value = F.col(f)
        v = clean_field(value, drop_commas=f in ("first_name", "last_name"),
                        null_token="null" if f in NULL_TOKEN_FIELDS else None)
        if escape:
            v = F.replace(v, F.lit('"'), F.lit('""'))
        parts.append(F.concat(F.lit('"'), v, F.lit('"')))
    return F.concat_ws(",", *parts)


def student_extract_file(table: DataFrame, birth_format: str = "yyyy-MM-dd", escape: bool = False) -> DataFrame:
    """Distinct feed lines of the roster rows that have a programme.

    By default quotes inside values are written as they are; ``escape``
    doubles them so the file parses as CSV.
    """
    line = student_feed_line(birth_format, escape)
    return table.where(F.col("program").isNotNull()).select(line.alias("line")).distinct()


def write_student_feed(table: DataFrame, feed_root: str, single_file: bool = False) -> str:
    return write_feed(student_extract_file(table), STUDENT_FEED_HEADER, feed_root, single_file=single_file)


def student_feed_from_stored(spark, out_root: str, single_file: bool = False, birth_format: str = "yyyy-MM-dd", escape: bool = False) -> DataFrame:
    """Second step alone: render the stored roster table to a new feed version."""
    lines = student_extract_file(read_table(spark, f"{out_root.rstrip('/')}/student_roster"), birth_format, escape)
    with Run(spark, out_root) as run:
        run.feed("student_feed", lines, STUDENT_FEED_HEADER, single_file)
    return lines


def student_extract_run(src: Sources, out_root: str, term: str | None = None, as_of: str = DEFAULT_AS_OF, programs=None,
                        single_file: bool = False, birth_format: str = "yyyy-MM-dd", escape: bool = False, text_order: bool = False,
                        min_lines: int = 0) -> DataFrame:
    """Resolve the term, then publish the roster table and the feed rendered from it, together.

    ``birth_format`` and ``escape`` are those of :func:`student_feed_line`,
    ``text_order`` is that of :func:`student_table_maintain`.  A feed with fewer
    than ``min_lines`` lines fails the run.  Returns the distinct lines.
    """
    with Run(src.spark, out_root) as run:
        stored = run.table("student_roster", student_table_maintain(src, resolve_term(src, term, as_of), programs, text_order))
        lines = student_extract_file(stored, birth_format, escape)
        run.feed("student_feed", lines, STUDENT_FEED_HEADER, single_file, min_lines)
    return lines


def student_headcount_by_program(src: Sources, term: str = DEFAULT_TERM, programs=None) -> DataFrame:
    """Distinct students and roster rows per programme."""
    return (student_table_maintain(src, term, programs).groupBy("program")
            .agg(F.countDistinct("person_id").alias("students"), F.count(F.lit(1)).alias("roster_rows")))


def student_multi_row_people(src: Sources, term: str = DEFAULT_TERM, programs=None) -> DataFrame:
    """Students with two or more roster rows, and the distinct values behind the fan-out."""
    return (student_table_maintain(src, term, programs).groupBy("person_id")
            .agg(F.count(F.lit(1)).alias("roster_rows"), F.countDistinct("program").alias("programs_n"),
                 F.countDistinct("email").alias("emails_n"), F.countDistinct("grad_year").alias("grad_years_n"))
            .where(F.col("roster_rows") >= 2))


def student_drop_reasons(src: Sources, term: str = DEFAULT_TERM, programs=None) -> DataFrame:
    """For each person with an allow-listed curriculum, the first roster requirement they fail, or kept."""
    progs = _programs(src, programs)
    people = keep_codes(src.curricula.select("person_id", "program"), "program", progs).select("person_id").distinct()

    def mark(df: DataFrame, name: str) -> DataFrame:
        return df.select("person_id").distinct().withColumn(name, F.lit(True))

    cur = student_current_curriculum(src, progs)
    names = current_rows(src.person_names, "change_ind")
    details = src.person_details.select("person_id", "ethnicity_code")
    known_eth = details.join(ethnicity_codes(src).select("ethnicity_code"), "ethnicity_code", "left_semi")
    known_prog = cur.join(program_codes(src).select("program"), "program", "left_semi")
    flags = (people
             .join(mark(cur, "_cur"), "person_id", "left")
             .join(mark(student_latest_record(src, term), "_rec"), "person_id", "left")
             .join(mark(names, "_name"), "person_id", "left")
             .join(mark(details, "_det"), "person_id", "left")
             .join(mark(known_eth, "_eth"), "person_id", "left")
             .join(mark(known_prog, "_prog"), "person_id", "left"))
    reason = (F.when(F.col("_cur").isNull(), "no_active_curriculum")
              .when(F.col("_rec").isNull(), "no_current_record")
              .when(F.col("_name").isNull(), "no_current_name")
              .when(F.col("_det").isNull(), "no_details")
              .when(F.col("_eth").isNull(), "unknown_ethnicity")
              .when(F.col("_prog").isNull(), "unknown_program")
              .otherwise("kept"))
    return flags.select("person_id", reason.alias("reason"))


def student_feed_delta(src: Sources, term_1: str = "202620", term_2: str = DEFAULT_TERM, programs=None) -> DataFrame:
    """Student feed lines added and removed between the rosters of two terms (exact text)."""
    l1 = student_extract_file(student_table_maintain(src, term_1, programs))
    l2 = student_extract_file(student_table_maintain(src, term_2, programs))
    return line_changes(l1, l2)


def staff_student_mismatches(src: Sources, as_of: str = DEFAULT_AS_OF, term: str = DEFAULT_TERM, programs=None) -> DataFrame:
    """People on both rosters whose names, sign-on ids or (lower-cased) email addresses differ between them."""
    fields = ["net_id", "last_name", "first_name", "email"]

    def side(roster: DataFrame) -> DataFrame:
        return blank_to_null(roster.select("public_id", *fields).withColumn("email", F.lower("email")), fields)

    return value_set_changes(side(staff_extract_table(src, as_of, term)), side(student_table_maintain(src, term, programs)),
                             "public_id", fields, "staff_values", "student_values", in_both=True)
