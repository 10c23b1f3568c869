"""Jobs over the network of people who work on the same projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.operators.communities import communities
from workledger.plans.skills import project_key_people, project_staff
from workledger.session import cut_lineage, store_round
from workledger.sources.tables import read_table

DAMPING = 0.85
# The walk has settled when a step moves less than this share of it.
SETTLED = 1e-12


def key_connectors(spark: SparkSession, base: str) -> DataFrame:
    """Employees by how far their colleagues depend on them, directly and through others.

    On every project, each of the staff is linked to each other key person.  ``score`` is
    the PageRank over these links: where an endless walk along them is to be found.
    An employee without links goes to anyone, and so does any other step now and then.

    A link is never a row.  What the staff of a project pass on is summed per project and
    then handed to its key people, less what came from themselves.  Employees who are
    no one's key person all have the same score, so only the key people are followed.
    """
    employees = read_table(spark, base, "employees").select("emp_id")
    people = employees.count()
    keys = cut_lineage(project_key_people(spark, base).select("proj_id", "emp_id"))
    per_project = keys.groupBy("proj_id").agg(F.count(F.lit(1)).alias("keys"))
    staff = project_staff(spark, base).join(employees, "emp_id", "left_semi").join(per_project, "proj_id")
    known = keys.groupBy("emp_id").agg(F.count(F.lit(1)).alias("key_projects"))
    # A key person has no link to themselves.
    links = staff.groupBy("emp_id").agg(F.sum("keys").alias("all")).join(known, "emp_id", "left").select(
        "emp_id", "key_projects", (F.col("all") - F.coalesce("key_projects", F.lit(0))).alias("links")
    )
    linked = cut_lineage(links.where("links > 0"))
    share = cut_lineage(staff.select("proj_id", "emp_id").join(linked.select("emp_id", "key_projects", (1 / F.col("links")).alias("share")), "emp_id"))
    # What the others pass on to a project, for a score of 1 each.
    others = cut_lineage(share.where("key_projects is null").groupBy("proj_id").agg(F.sum("share").alias("others")))
    led = cut_lineage(share.where("key_projects is not null").select("proj_id", "emp_id", "share"))
    own = cut_lineage(known.join(linked.select("emp_id", (1 / F.col("links")).alias("share")), "emp_id", "left"))
    idle = people - known.count() - linked.where("key_projects is null").count()
    scores, common = cut_lineage(own.select("emp_id", "key_projects", "share", F.lit(1 / people if people else 0.0).alias("score"))), 1 / people if people else 0.0
    while people:
        lost = idle * common + (scores.where("share is null").agg(F.sum("score")).first()[0] or 0.0)
        anyone = (1 - DAMPING + DAMPING * lost) / people
        passed = led.join(scores.select("emp_id", "score"), "emp_id").groupBy("proj_id").agg(F.sum(F.col("share") * F.col("score")).alias("led"))
        held = keys.join(passed, "proj_id", "left").join(others, "proj_id", "left").groupBy("emp_id").agg(
            F.sum(F.coalesce("led", F.lit(0.0)) + F.coalesce("others", F.lit(0.0)) * common).alias("held")
        )
        gained = F.col("held") - F.coalesce("share", F.lit(0.0)) * F.col("score") * F.col("key_projects")
        moved = store_round(scores.join(held, "emp_id").withColumn("next", F.lit(anyone) + DAMPING * gained))
        change = (moved.agg(F.sum(F.abs(F.col("next") - F.col("score")))).first()[0] or 0.0) + abs(anyone - common) * (people - known.count())
        scores, common = moved.select("emp_id", "key_projects", "share", F.col("next").alias("score")), anyone
        if change < SETTLED:
            break
    return employees.join(scores.select("emp_id", "key_projects", "score"), "emp_id", "left").select(
        "emp_id", F.coalesce("key_projects", F.lit(0)).cast("long").alias("key_projects"), F.coalesce("score", F.lit(common)).alias("score")
    )


def working_communities(spark: SparkSession, base: str) -> DataFrame:
    """Groups of employees who mostly work on the same projects.

    ``community_id`` is the smallest employee of the community and ``members`` its size.
    ``projects`` counts the employee's current projects and ``inside`` those that belong
    to the community.  ``modularity`` is one value for the whole company: near 0 if people
    work together as by chance, near 1 if the communities hardly touch.  An employee who
    has no project, or fits nowhere better than chance, is a community of one.
    """
    employees = read_table(spark, base, "employees").select("emp_id").dropna().distinct()
    staff = cut_lineage(project_staff(spark, base).join(employees, "emp_id", "left_semi"))
    people, projects, modularity = communities(staff.select(F.col("emp_id").alias("member"), F.col("proj_id").alias("group")))
    groups = people.groupBy("label").agg(F.min("id").alias("community_id"), F.count(F.lit(1)).alias("members"))
    placed = people.join(groups, "label").select(F.col("id").alias("emp_id"), "label", "community_id", "members")
    booked = staff.join(projects.select(F.col("id").alias("proj_id"), F.col("label").alias("of")), "proj_id", "left").join(placed, "emp_id", "left")
    counts = booked.groupBy("emp_id").agg(F.count(F.lit(1)).alias("projects"), F.count(F.when(F.col("of") == F.col("label"), 1)).alias("inside"))
    return employees.join(placed, "emp_id", "left").join(counts, "emp_id", "left").select(
        "emp_id", F.coalesce("community_id", "emp_id").alias("community_id"), F.coalesce("members", F.lit(1)).cast("long").alias("members"),
        F.coalesce("projects", F.lit(0)).cast("long").alias("projects"), F.coalesce("inside", F.lit(0)).cast("long").alias("inside"),
        F.lit(modularity).alias("modularity"),
    )
