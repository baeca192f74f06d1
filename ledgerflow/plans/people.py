"""One record for each person among the repeated inserts of the student sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.components import linked_groups, shared_value_links
from ledgerflow.session import checkpointed, run_dir
from ledgerflow.sources.tables import read_table

CONTACTS = ["email", "phone"]
PROFILE = ["name", *CONTACTS, "alone"]


def merge_people(signups: DataFrame, map_path: str) -> DataFrame:
    """One row per person, and at ``map_path`` the ``person_id`` of every signup ``id``.

    Signups with the same name that share an email (in lower case, without white space around it) or a phone (its digits) are one
    person, as are those linked through others. Equal signups are counted together first, so that
    only different spellings of a person have to be linked. Age, email and phone are the latest known ones.
    """
    email, phone = F.lower(F.regexp_replace("email", r"^\s+|\s+\z", "")), F.regexp_replace("phone", "[^0-9]", "")
    clean = signups.withColumns({"email": F.nullif(email, F.lit("")), "phone": F.nullif(phone, F.lit(""))})
    latest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("created_at", "id", c))).alias(c)
    own, keys = [F.col(c).alias(f"own_{c}") for c in CONTACTS], [F.coalesce(c, F.lit("")).alias(c) for c in CONTACTS]
    grouped = clean.select("id", "created_at", "age", "name", *own, *keys)
    # Without email and phone a signup has nothing to be linked by, not even to an equal one.
    grouped = grouped.withColumn("alone", F.when((F.col("email") == "") & (F.col("phone") == ""), F.col("id").cast("string")).otherwise(""))
    profiles = checkpointed(grouped.groupBy(*PROFILE).agg(
        F.min("id").alias("profile"), F.count(F.lit(1)).alias("inserts"), latest("age"), latest("own_email"), latest("own_phone"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
    ))
    known = profiles.select("profile", "name", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in CONTACTS])
    links = [shared_value_links(known, "profile", ["name", c]) for c in CONTACTS]
    groups = linked_groups(links[0].union(links[1])).withColumnRenamed("id", "profile")
    people = checkpointed(profiles.join(groups, "profile", "left").withColumn("person_id", F.coalesce("group", "profile")).drop("group"))
    grouped.join(people.select(*PROFILE, "person_id"), PROFILE).select("id", "person_id").write.mode("overwrite").parquet(map_path)
    merged = people.groupBy("person_id").agg(
        F.min("name").alias("name"), F.sum("inserts").alias("inserts"), *[F.max(c).alias(c) for c in ("age", "own_email", "own_phone")],
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
    )
    return merged.select(
        "person_id", "name", "inserts", "age.age", F.col("own_email.own_email").alias("email"), F.col("own_phone.own_phone").alias("phone"),
        "first_at", "last_at",
    )


def student_person_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_people(read_table(spark, base_dir, "student_signups"), f"{run_dir(spark, 'people')}/signup_person")


STUDENT_PERSON_MERGE_SQL = r"""
WITH RECURSIVE s AS (
  SELECT id, name, age, created_at, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email,
         nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone FROM student_signups),
p AS (SELECT name, email, phone, CASE WHEN email IS NULL AND phone IS NULL THEN id END AS alone, min(id) AS k FROM s GROUP BY ALL),
l AS (SELECT x.k AS a, y.k AS b FROM p x JOIN p y ON x.name = y.name AND (x.email = y.email OR x.phone = y.phone)),
r AS (SELECT k AS a, k AS b FROM p UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a),
g AS (SELECT a AS k, min(b) AS person_id FROM r GROUP BY a),
m AS (SELECT s.*, person_id FROM s JOIN p ON s.name = p.name AND s.email IS NOT DISTINCT FROM p.email AND s.phone IS NOT DISTINCT FROM p.phone
        AND (p.alone IS NULL OR p.alone = s.id)
      JOIN g USING (k))
SELECT person_id, min(name) AS name, count(*) AS inserts, arg_max(age, (created_at, id)) FILTER (WHERE age IS NOT NULL) AS age,
       arg_max(email, (created_at, id)) FILTER (WHERE email IS NOT NULL) AS email,
       arg_max(phone, (created_at, id)) FILTER (WHERE phone IS NOT NULL) AS phone, min(created_at) AS first_at, max(created_at) AS last_at
FROM m GROUP BY person_id
"""
