"""Jobs about people as such: who can be alerted, and which records describe one human."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.columns import concat_present, concat_text, format_phone, normalize_email, ts_micros
from rosterflow.plans.audit import person_duplicate_groups
from rosterflow.plans.common import DEFAULT_AS_OF, DEFAULT_TERM
from rosterflow.plans.staff import eligible_jobs, registered_people
from rosterflow.session import materialize
from rosterflow.sources.sinks import Run
from rosterflow.sources.tables import Sources, blank_to_null


def _trimmed(text: str | Column) -> Column:
    """Lower-cased text without outer spaces; NULL when nothing is left."""
    return F.nullif(F.btrim(F.lower(text), F.lit(" ")), F.lit(""))


# ---------------------------------------------------------------- alerts

def emergency_notification_list(src: Sources, as_of: str = DEFAULT_AS_OF, term: str = DEFAULT_TERM) -> DataFrame:
    """Everyone who works here at ``as_of`` or is registered in ``term`` or later, once, with all ways to reach them.

    ``emails`` are the active addresses, ``phones`` the active ten-digit
    numbers other than fax.  People without any stay on the list with empty
    lists, since somebody must reach them in another way.
    """
    staff = eligible_jobs(src, as_of).select("person_id", F.lit(True).alias("staff"), F.lit(False).alias("student"))
    students = registered_people(src, term).select("person_id", F.lit(False).alias("staff"), F.lit(True).alias("student"))
    people = staff.unionByName(students).groupBy("person_id").agg(F.max("staff").alias("is_staff"), F.max("student").alias("is_student"))

    email = F.when((F.col("channel") == "EMAIL") & (F.col("status") == "A"), _trimmed("email_address"))
    digits = F.regexp_replace(concat_text("area", "number"), "[^0-9]", "")
    in_use = (F.col("channel") == "PHONE") & F.nullif("status", F.lit("")).isNull() & (F.col("type_code") != "FAX")
    contacts = src.contact_points.select("person_id", email.alias("email"), F.when(in_use & (F.length(digits) == 10), digits).alias("phone"))
    contacts = (contacts.where("email IS NOT NULL OR phone IS NOT NULL").groupBy("person_id")
                .agg(F.sort_array(F.collect_set("email")).alias("emails"), F.sort_array(F.collect_set("phone")).alias("phones")))

    fields = ["last_name", "first_name", "area", "number"]
    first = (blank_to_null(src.emergency_contacts.select("person_id", "priority", *fields))
             .groupBy("person_id").agg(F.max(F.struct("priority", *fields)).alias("c")).select("person_id", "c.*"))
    emergency = first.select("person_id", concat_text("last_name", F.lit(", "), "first_name").alias("emergency_name"),
                             concat_present("area", "number").alias("emergency_phone"))

    none = F.array().cast("array<string>")
    return (people.join(contacts, "person_id", "left").join(emergency, "person_id", "left")
            .select("person_id", "is_staff", "is_student", F.coalesce("emails", none).alias("emails"),
                    F.coalesce("phones", none).alias("phones"), "emergency_name", "emergency_phone"))


# ---------------------------------------------------------------- one record per human

def person_masters(src: Sources) -> DataFrame:
    """Every ``person_id`` with its ``master_id``, the smallest id among the records of the same human."""
    ids = (src.person_names.select("person_id").unionByName(src.person_details.select("person_id"))
           .unionByName(src.contact_points.select("person_id")).distinct())
    groups = person_duplicate_groups(src).select("person_id", "group_id")
    return ids.join(groups, "person_id", "left").select("person_id", F.coalesce("group_id", "person_id").alias("master_id"))


def _ranked(*parts: tuple[str, Column]) -> Column:
    """A struct whose minimum is the first row by ``parts``, NULLs last; it holds each part under its name."""
    return F.struct(*[c for name, part in parts for c in (part.isNull().alias(f"no_{name}"), part.alias(name))])


def _latest(ts: str, *parts: tuple[str, Column]) -> Column:
    """As :func:`_ranked`, but undated rows come first, then those of the latest ``ts``."""
    return F.struct(F.col(ts).isNotNull().alias("dated"), (-ts_micros(ts)).alias("age"), _ranked(*parts).alias("row"))


def master_records(src: Sources, masters: DataFrame) -> DataFrame:
    """One row per ``master_id`` of ``masters``, with the best name, ids and contact details of all its records.

    The candidates of each record are reduced to its best ones first, and
    these once more per human.  So neither a person with very many rows nor a
    human with very many records fills one task.
    """
    names = ["public_id", "last_name", "first_name", "middle_name"]
    current = F.col("change_ind").isNull()
    name = blank_to_null(src.person_names).groupBy("person_id").agg(
        F.min(F.when(current, _latest("activity_ts", *[(c, F.col(c)) for c in names]))).alias("name"))

    def of_smallest(value: str) -> Column:
        return F.min(F.when(F.col(value).isNotNull(), F.struct("person_id", value))).alias(value)

    details = blank_to_null(src.person_details.select("person_id", "net_id", "birth_date")).groupBy("person_id").agg(
        of_smallest("net_id"), of_smallest("birth_date"))

    address = _trimmed("email_address")
    preferred = (F.col("channel") == "EMAIL") & (F.col("status") == "A") & (F.col("preferred_ind") == "Y") & address.isNotNull()
    phone = (F.col("channel") == "PHONE") & F.col("status").isNull()
    number = _latest("activity_ts", ("value", format_phone("area", "number")))
    contacts = blank_to_null(src.contact_points).groupBy("person_id").agg(
        F.min(F.when(preferred, _latest("activity_ts", ("value", address)))).alias("email"),
        F.min(F.when(phone & (F.col("type_code") == "MA"), number)).alias("phone"),
        F.min(F.when(phone & (F.col("type_code") == "CEL"), number)).alias("cell_phone"))

    best = ["name", "net_id", "birth_date", "email", "phone", "cell_phone"]
    humans = (masters.join(name, "person_id", "left").join(details, "person_id", "left").join(contacts, "person_id", "left")
              .groupBy("master_id").agg(F.count(F.lit(1)).alias("members"), *[F.min(c).alias(c) for c in best]))
    return humans.select(F.col("master_id").alias("person_id"), "members", *[f"name.row.{c}" for c in names], "net_id.net_id",
                         "birth_date.birth_date", *[F.col(f"{c}.row.value").alias(c) for c in ("email", "phone", "cell_phone")])


def person_master_records(src: Sources, out_root: str) -> DataFrame:
    """Publish who belongs to which human (``person_masters``) and one ``master_records`` row per human, both at once."""
    with Run(src.spark, out_root) as run:
        masters = run.table("person_masters", person_masters(src))
        return run.table("master_records", master_records(src, masters))


# ---------------------------------------------------------------- names that nearly agree

#: Characters of a name from which its shortened texts are made.  Longer names may share them more often, but miss none.
KEYED_LENGTH = 64

#: Different names on one birth date up to which comparing them all costs no more than making their shortened texts.
CROWDED_DATE = 5000


def _shortened(text: Column, most: int) -> Column:
    """All texts that arise from ``text`` by leaving out up to ``most`` characters."""
    def at_most_one_less(t: Column) -> Column:  # place 0 leaves nothing out
        return F.transform(F.sequence(F.lit(0), F.length(t)), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    found = F.array(text)
    for _ in range(most):
        found = F.array_distinct(F.flatten(F.transform(found, at_most_one_less)))
    return found


def _pieces(text: Column, max_edits: int, longer: int = 0, moves: bool = False) -> list[Column]:
    """Keys of the ``max_edits + 1`` pieces of a text that ``text`` is, or with ``moves`` of one ``longer`` characters shorter.

    Of that many pieces, one is whole after ``max_edits`` edits and has just
    as many edits before it as pieces.  So piece ``i`` moves by ``i`` places
    at most, and what follows it by ``max_edits - i`` at most.
    """
    length, n = F.length(text) - longer, max_edits + 1
    keys = []
    for i in range(n):
        start, end = (F.floor(length * j / n).cast("int") for j in (i, i + 1))
        for move in range(-i, i + 1) if moves else (0,):
            if not moves or abs(longer - move) <= max_edits - i:
                keys.append(F.xxhash64("birth_date", length, F.lit(i), F.substring(text, start + move + 1, end - start)))
    return keys


def similar_names(names: DataFrame, max_edits: int) -> DataFrame:
    """Pairs of different names on one birth date that are at most ``max_edits`` apart: ``birth_date, name_1, name_2, edits``.

    A name is cut into one piece more than there may be edits, so a similar
    name holds one of the pieces unchanged, near its place.  Each name owns
    its pieces and seeks those of names that are no longer than itself.

    Where very many people share a birth date, a common surname would bring
    too many together.  There, names meet on shortened texts: two such names
    become equal when up to ``max_edits`` characters are left out of each, and
    so do their beginnings of one length.  A name has about as many of these
    as half the square of its length (for two edits), so names are dealt out
    to all tasks first.
    """
    # There are no more crowded dates than days on which people are born, so they fit into every task.
    crowded = names.groupBy("birth_date").count().where(F.col("count") > CROWDED_DATE).select("birth_date", F.lit(True).alias("crowded"))
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = names.repartition(tasks, F.xxhash64("birth_date", "name")).join(F.broadcast(crowded), "birth_date", "left")

    name = F.col("name")
    shortened = F.transform(_shortened(F.substring(name, 1, KEYED_LENGTH), max_edits), lambda text: F.xxhash64("birth_date", text))
    owned = F.array(*_pieces(name, max_edits))
    sought = F.array(*[key for longer in range(max_edits + 1) for key in _pieces(name, max_edits, longer, moves=True)])

    def keyed(pieces: Column, i: int) -> DataFrame:
        return names.select("birth_date", name.alias(f"name_{i}"), F.explode(F.when(F.col("crowded"), shortened).otherwise(pieces)).alias("key"))

    in_order = "length(name_1) < length(name_2) OR (length(name_1) = length(name_2) AND name_1 < name_2)"
    return (keyed(owned, 1).join(keyed(sought, 2), ["key", "birth_date"]).where(in_order)
            .withColumn("edits", F.levenshtein("name_1", "name_2", max_edits)).where("edits >= 0")
            .select("birth_date", F.least("name_1", "name_2").alias("name_1"), F.greatest("name_1", "name_2").alias("name_2"), "edits").distinct())


def person_lookalikes(src: Sources, max_edits: int = 2) -> DataFrame:
    """Persons of one birth date with nearly the same full name whom no shared id or address links.

    ``edits`` is the smallest distance between any of their names, former
    ones included.  Known duplicates are set apart group by group before
    persons are paired, so their pairs are not formed.  The named persons are
    stored once, as every later step reads them.
    """
    full = F.concat(_trimmed("last_name"), F.lit(" "), _trimmed("first_name"))
    born = src.person_details.where("birth_date IS NOT NULL").select("person_id", "birth_date").distinct()
    known = person_duplicate_groups(src).select("person_id", "group_id")
    # By their expected sizes birth dates and groups look small enough to send to every task, through the driver; their rows may be many.
    people = materialize(src.person_names.select("person_id", full.alias("name")).where("name IS NOT NULL").distinct()
                         .join(born.hint("merge"), "person_id").join(known.hint("merge"), "person_id", "left")
                         .select("person_id", "birth_date", "name", F.coalesce("group_id", "person_id").alias("human")))

    holders = people.select("birth_date", "name", "human").distinct()
    names = holders.groupBy("birth_date", "name").agg(F.count(F.lit(1)).alias("humans"))
    near = similar_names(names, max_edits)
    same = names.where("humans > 1").select("birth_date", F.col("name").alias("name_1"), F.col("name").alias("name_2"), F.lit(0).alias("edits"))

    def side(rows: DataFrame, i: int) -> DataFrame:
        return rows.select("birth_date", *[F.col(c).alias(f"{c}_{i}") for c in rows.columns if c != "birth_date"])

    humans = (near.unionByName(same).join(side(holders, 1), ["birth_date", "name_1"]).join(side(holders, 2), ["birth_date", "name_2"])
              .where("human_1 < human_2 OR (human_1 > human_2 AND name_1 < name_2)"))
    pairs = (humans.join(side(people, 1), ["birth_date", "name_1", "human_1"]).join(side(people, 2), ["birth_date", "name_2", "human_2"]))
    return (pairs.groupBy(F.least("person_id_1", "person_id_2").alias("person_id_1"), F.greatest("person_id_1", "person_id_2").alias("person_id_2"),
                          "birth_date").agg(F.min("edits").alias("edits")))
