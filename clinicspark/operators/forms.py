"""Sign-up and maintenance forms, checked and applied in the order they were posted.

Only stored rows can be edited, deleted or given an account, and edits aren't checked for duplicates. So what a
stored row holds at any time follows from the log alone, without knowing which new rows were accepted. That lets
whole-table joins decide every post as if the posts had been applied one by one:

* the first valid deletion of a row ends it; later posts about it find nothing;
* a unique value is taken if a stored row holds it at that time, and of the other posts that want it the first wins;
* the account that a card number belongs to never changes: accounts are never deleted and new ones rank last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicspark import codes
from clinicspark.operators.applied import Applied
from clinicspark.operators.ordering import with_new_keys
from clinicspark.operators.quality import posted_violations
from clinicspark.session import cut_lineage
from clinicspark.sources.tables import KEYS, SCHEMAS, ClinicTables

# the form rules of each action and the forms they apply to
ACTION_FORMS: dict[str, tuple[tuple[str, str], ...]] = {
    "sign_up": (("sign_up", "account"),),
    "add_doctor_account": (("account", "account"), ("doctor", "doctor")),
    "add_doctor": (("doctor", "doctor"),),
    "edit_doctor": (("doctor", "doctor"),),
    "add_patient": (("patient", "patient"),),
    "edit_patient": (("patient", "patient"),),
    "add_drug": (("drug", "drug"),),
    "edit_drug": (("drug", "drug"),),
    "add_check_item": (("check_item", "check_item"),),
    "edit_check_item": (("check_item", "check_item"),),
}
# the kind of stored row that an action changes
TARGETS = {
    "edit_doctor": "doctor", "delete_doctor": "doctor", "add_doctor_account": "doctor",
    "edit_patient": "patient", "delete_patient": "patient", "edit_drug": "drug", "edit_check_item": "check_item",
}
# the value that a new row may not share with another row
UNIQUE = {"sign_up": "account.username", "add_doctor_account": "account.username", "add_doctor": "doctor.phone",
          "add_patient": "patient.id_card"}
FORMS = ("account", "doctor", "patient", "drug", "check_item")


def _by_action(choices: dict[str, Column]) -> Column:
    """The choice of each row's action, NULL for other actions."""
    return F.coalesce(*[F.when(F.col("action") == a, c) for a, c in choices.items()])


def _posts(log: DataFrame) -> DataFrame:
    """Each post once, with its rules' violations (NULL if the action has no form)."""
    posts = log.dropDuplicates(["post_id"])
    found = {a: F.array_sort(F.concat(*[posted_violations(posts, rules, form) for rules, form in forms]))
             for a, forms in ACTION_FORMS.items()}
    return posts.withColumn("violations", _by_action(found))


def validate_form_posts(db: ClinicTables) -> DataFrame:
    """Form-rule violations of every posted form; deletions and unknown actions have no form and give no row."""
    return _posts(db.form_log).where(F.col("action").isin(*ACTION_FORMS)).select("post_id", "action", "violations")


def _judge(db: ClinicTables) -> DataFrame:
    """Posts with ``at`` (their place in the order), ``kind`` and ``target`` of the row to change, and ``refused``.

    ``refused`` is FORBIDDEN, NOT_FOUND or INVALID, or NULL for posts that only a duplicate can still stop.
    """
    posts = _posts(db.form_log).withColumns({
        "at": F.struct("posted_at", "post_id"), "kind": _by_action({a: F.lit(k) for a, k in TARGETS.items()}),
        "target": _by_action({a: F.col(KEYS[k]) for a, k in TARGETS.items()}),
        # posts by nobody and posts without a target get keys of their own, so they don't meet in one task
        "_who": F.coalesce("user_id", "post_id"), "_known": F.col("user_id").isNotNull()})
    admins = db.sys_user.where(F.col("role") == codes.ROLE_ADMIN).select(
        F.col("id").alias("_who"), F.lit(True).alias("_known"), F.lit(True).alias("_admin")).distinct()
    stored = reduce(DataFrame.unionAll, [
        db.table(k).select(F.lit(k).alias("_kind"), F.col(KEYS[k]).alias("_id")).distinct() for k in sorted(set(TARGETS.values()))])
    posts = (posts.join(admins, ["_who", "_known"], "left")
             .withColumns({"_kind": F.coalesce("kind", F.lit("")), "_id": F.coalesce("target", "post_id"),
                           "_aimed": F.col("target").isNotNull()})
             .join(stored.withColumns({"_aimed": F.lit(True), "_stored": F.lit(True)}), ["_kind", "_id", "_aimed"], "left"))
    allowed = (F.col("action") == "sign_up") | F.col("_admin").isNotNull()
    gone = (posts.where(F.col("action").startswith("delete_") & F.col("_admin") & F.col("_stored"))
            .groupBy("_kind", "_id", "_aimed").agg(F.min("at").alias("_gone")))
    posts = posts.join(gone, ["_kind", "_id", "_aimed"], "left")
    missing = F.col("kind").isNotNull() & (F.col("_stored").isNull() | F.coalesce(F.col("at") > F.col("_gone"), F.lit(False)))
    no_form = F.col("action").isin("delete_doctor", "delete_patient")
    valid = no_form | F.coalesce(F.size("violations") == 0, F.lit(False))
    refused = F.when(~F.coalesce(allowed, F.lit(False)), "FORBIDDEN").when(missing, "NOT_FOUND").when(
        ~F.coalesce(valid, F.lit(False)), "INVALID")
    return posts.select("post_id", "posted_at", "at", "action", "kind", "target", *FORMS, refused.alias("refused"))


def _held(db: ClinicTables, ready: DataFrame, kind: str, column: str) -> DataFrame:
    """What stored rows hold in ``column`` over time: value, id, ``since`` (NULL: from the start) and ``until``."""
    changes = ready.where((F.col("kind") == kind) & F.col("action").isin(f"edit_{kind}", f"delete_{kind}")).select(
        F.col("target").alias("id"), F.when(F.col("action") == f"edit_{kind}", F.col(kind)[column]).alias("value"),
        F.col("at").alias("since"))
    first = db.table(kind).select(F.col(KEYS[kind]).alias("id"), F.col(column).alias("value"),
                                  F.lit(None).cast(ready.schema["at"].dataType).alias("since"))
    row = Window.partitionBy("id").orderBy(F.col("since").asc_nulls_first())
    # an edit that keeps the value doesn't start a new span
    changed = first.unionAll(changes).withColumn("_same", F.col("since").isNotNull() & F.col("value").eqNullSafe(F.lag("value").over(row)))
    return (changed.where("not _same").withColumn("until", F.lead("since").over(row))
            .where(F.col("value").isNotNull()).select("value", "id", "since", "until"))


def _holders(wanted: DataFrame, held: DataFrame) -> DataFrame:
    """``post_id`` and the lowest ``holder`` of its ``value`` at its time, for posts whose value someone holds."""
    then = (F.col("since").isNull() | (F.col("since") < F.col("at"))) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    return wanted.join(held, "value").where(then).groupBy("post_id").agg(F.min("id").alias("holder"))


def apply_form_posts(db: ClinicTables) -> Applied:
    """Apply every post in (posted_at, post_id) order; one row per post: post_id, action, outcome, linked.

    Outcomes, first that applies: FORBIDDEN (only administrators may do more than sign up), NOT_FOUND (the row to
    change isn't stored or was deleted), INVALID, DUPLICATE (username, a new doctor's phone or a new patient's card
    number is held by another row), APPLIED. A new account belongs to the lowest patient with its card number, and a
    new or edited patient takes over the lowest account with theirs; ``linked`` says whether there was one.
    Deleted doctors and patients leave NULL references. Copies of a post count once.
    """
    judged = cut_lineage(_judge(db))
    ready = judged.where(F.col("refused").isNull())
    cards = cut_lineage(_held(db, ready, "patient", "id_card"))
    never = F.lit(None).cast(judged.schema["at"].dataType)
    names = db.sys_user.select(F.col("username").alias("value"), "id", never.alias("since"), never.alias("until"))
    taken = {"username": names, "phone": _held(db, ready, "doctor", "phone"), "id_card": cards}

    accepted = []
    for column, held in taken.items():
        actions = [a for a, c in UNIQUE.items() if c.endswith("." + column)]
        wanted = ready.where(F.col("action").isin(*actions)).select("post_id", "at", F.col(UNIQUE[actions[0]]).alias("value"))
        free = wanted.join(_holders(wanted, held), "post_id", "left_anti")
        accepted.append(free.groupBy("value").agg(F.min_by("post_id", "at").alias("post_id")).select("post_id"))
    unique = reduce(DataFrame.unionAll, accepted).withColumn("_first", F.lit(True))
    outcome = F.coalesce("refused", F.when(F.col("action").isin(*UNIQUE) & F.col("_first").isNull(), "DUPLICATE"), F.lit("APPLIED"))
    posts = cut_lineage(judged.join(unique, "post_id", "left").withColumn("outcome", outcome).drop("refused", "_first"))
    done = posts.where("outcome = 'APPLIED'")

    def added(kind: str, *actions: str) -> DataFrame:
        return with_new_keys(done.where(F.col("action").isin(*actions)), db.table(kind), KEYS[kind], [F.col("posted_at"), F.col("post_id")])

    accounts = cut_lineage(added("sys_user", "sign_up", "add_doctor_account").select("id", "post_id", "at", "action", "target", "account"))
    patients = cut_lineage(added("patient", "add_patient").select("patient_id", "post_id", "at", "patient"))

    signed = accounts.where("action = 'sign_up'").select("id", "post_id", "at", F.col("account.id_card").alias("value"))
    all_cards = cards.unionAll(patients.select("patient.id_card", "patient_id", "at", never))
    signed = signed.join(_holders(signed.drop("id"), all_cards), "post_id", "left")
    owners = (db.sys_user.where("id_card is not null").select(F.col("id_card").alias("value"), "id", never.alias("since"))
              .unionAll(signed.select("value", "id", "at")).groupBy("value").agg(F.min_by(F.struct("id", "since"), "id").alias("_own")))
    claims = patients.select("post_id", "at", "patient_id", F.col("patient.id_card").alias("value")).unionAll(
        done.where("action = 'edit_patient'").select("post_id", "at", "target", "patient.id_card"))
    claims = claims.join(owners, "value").where(F.col("_own.since").isNull() | (F.col("_own.since") < F.col("at")))
    links = cut_lineage(signed.select("post_id", "at", "id", F.col("holder").alias("patient_id")).unionAll(
        claims.select("post_id", "at", "_own.id", "patient_id")))

    linking = F.col("action").isin("sign_up", "add_patient", "edit_patient") & (F.col("outcome") == "APPLIED")
    found = links.where("patient_id is not null").select("post_id", F.lit(True).alias("_linked"))
    outcomes = posts.join(found, "post_id", "left").select(
        "post_id", "action", "outcome", F.when(linking, F.coalesce("_linked", F.lit(False))).alias("linked"))
    return Applied(outcomes, _tables(db, done, accounts, patients, links, added))


def _tables(db: ClinicTables, done: DataFrame, accounts: DataFrame, patients: DataFrame, links: DataFrame, added) -> dict[str, DataFrame]:
    """The tables as the applied posts leave them."""
    def gone(kind: str, column: str) -> DataFrame:
        return done.where(F.col("action") == f"delete_{kind}").select(F.col("target").alias(column)).withColumn("_gone", F.lit(True))

    def without(child: DataFrame, name: str, column: str, kind: str) -> DataFrame:
        """``child`` with NULL references to deleted rows."""
        return child.join(gone(kind, column), column, "left").withColumn(
            column, F.when(F.col("_gone").isNull(), F.col(column))).select(*SCHEMAS[name].fieldNames())

    def edited(kind: str) -> DataFrame:
        key, fields = KEYS[kind], SCHEMAS["form_log"][kind].dataType.fieldNames()
        last = done.where(F.col("action") == f"edit_{kind}").groupBy(F.col("target").alias(key)).agg(F.max_by(kind, "at").alias("_form"))
        rows = db.table(kind).join(last, key, "left")
        return rows.withColumns({f: F.when(F.col("_form").isNotNull(), F.col("_form")[f]).otherwise(F.col(f)) for f in fields}).drop("_form")

    def whole(rows: DataFrame, kind: str) -> DataFrame:
        """New rows from their forms; columns that no form has are NULL."""
        names, fields = SCHEMAS[kind].fieldNames(), SCHEMAS["form_log"][kind].dataType.fieldNames()
        return rows.select(*[F.col(kind)[n].alias(n) if n in fields else F.col(n) if n == KEYS[kind] else
                             F.lit(None).cast(SCHEMAS[kind][n].dataType).alias(n) for n in names])

    out = {k: edited(k).unionByName(whole(added(k, f"add_{k}"), k)) for k in ("drug", "check_item")}
    pointed = accounts.where("action = 'add_doctor_account'").groupBy(F.col("target").alias("doctor_id")).agg(F.max_by("id", "at").alias("_uid"))
    doctor = edited("doctor").join(pointed, "doctor_id", "left").withColumn("user_id", F.coalesce("_uid", "user_id")).drop("_uid")
    out["doctor"] = doctor.join(gone("doctor", "doctor_id"), "doctor_id", "left_anti").unionByName(whole(added("doctor", "add_doctor"), "doctor"))
    out["patient"] = edited("patient").join(gone("patient", "patient_id"), "patient_id", "left_anti").unionByName(whole(patients, "patient"))

    role = F.when(F.col("action") == "sign_up", codes.ROLE_PATIENT).otherwise(codes.ROLE_DOCTOR)
    users = db.sys_user.unionByName(accounts.select(
        "id", "account.username", "account.password_hash", role.alias("role"),
        F.when(F.col("action") == "sign_up", F.col("account.id_card")).alias("id_card"), F.lit(None).cast("bigint").alias("patient_id")))
    last = links.groupBy("id").agg(F.max_by(F.struct("patient_id"), "at").alias("_link"))
    users = users.join(last, "id", "left").withColumn(
        "patient_id", F.when(F.col("_link").isNotNull(), F.col("_link.patient_id")).otherwise(F.col("patient_id"))).drop("_link")
    return out | {"sys_user": without(users, "sys_user", "patient_id", "patient"),
                  "schedule": without(db.schedule, "schedule", "doctor_id", "doctor"),
                  "registration": without(db.registration, "registration", "patient_id", "patient")}
