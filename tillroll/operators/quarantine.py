"""Setting bad records of a batch aside, so that the rest of it can be stored.

A record that is set aside gets the first rule that it breaks, in its column
``rule``; one that may be stored has none.  Every rule looks only at records
that the rules before it left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.operators.history import BEFORE_ALL
from tillroll.operators.merge import reduce_or
from tillroll.session import written

RULES = ("invalid", "unknown_reference", "repeated", "email_taken")


def invalid(records: DataFrame, refused: Column) -> DataFrame:
    """Distinct conformed records, with rule ``invalid`` where a value is null or ``refused``."""
    missing = reduce_or([F.col(c).isNull() for c in records.columns])
    return records.dropDuplicates(["_seq"]).withColumn("rule", F.when(missing | refused, "invalid"))


def repeated(records: DataFrame, key: str) -> DataFrame:
    """Set aside records whose ``key`` occurs again in the batch with a higher ``_seq``."""
    newest = records.where("rule is null").groupBy("batch_id", key).agg(F.max("_seq").alias("_seq"))
    return _unless_in(records, newest, "repeated")


def email_taken(users: DataFrame, stored: DataFrame) -> DataFrame:
    """Set aside users whose email another user has, in the store before the batch or later in the batch.

    What the store holds before a batch depends on the users set aside in
    earlier ones.  All batches are judged at once under an assumption about
    that, which their verdicts replace until nothing changes.  Each pass settles
    one more batch at least; two are usually enough.
    """
    left = users.where("rule is null").select("batch_id", "source_user_id", "email", "_seq")
    last = left.groupBy("batch_id", "email").agg(F.max("_seq").alias("_seq"))
    claims = written(_unless_in(left.withColumn("rule", F.lit(None).cast("string")), last, "email_taken")
                     .select(*left.columns, F.col("rule").isNull().alias("last"), F.col("rule").isNull().alias("stored")), "email-claims")
    known = stored.select("source_user_id", "email")
    holders = written(known.join(claims.select("source_user_id").distinct(), "source_user_id", "left_semi")
                      .unionByName(known.join(claims.select("email").distinct(), "email", "left_semi").select(*known.columns))
                      .distinct(), "email-holders")
    while True:
        verdicts = written(_judge_claims(claims, holders), "email-claims")
        settled = verdicts.where("stored != assumed").isEmpty()
        claims = verdicts.drop("assumed")
        if settled:
            return _unless_in(users, claims.where("stored").select("_seq"), "email_taken")


def _unless_in(records: DataFrame, kept: DataFrame, rule: str) -> DataFrame:
    """Give ``rule`` to records without one whose ``_seq`` is not in ``kept``."""
    found = kept.select("_seq", F.lit(True).alias("_kept"))
    return (records.join(found, "_seq", "left")
            .withColumn("rule", F.coalesce("rule", F.when(F.col("_kept").isNull(), rule))).select(*records.columns))


def _judge_claims(claims: DataFrame, holders: DataFrame) -> DataFrame:
    """``claims`` with ``stored`` judged anew; what it was is in ``assumed``.

    Counts the holders of each email before each batch, so no pair of users is ever built.
    """
    first = holders.select(F.lit(BEFORE_ALL).cast("bigint").alias("batch_id"), "source_user_id", "email",
                           F.lit(None).cast("bigint").alias("_seq"), F.lit(True).alias("last"), F.lit(True).alias("stored"))

    def earlier(key: str) -> WindowSpec:
        return Window.partitionBy(key).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)

    states = first.unionByName(claims).withColumn(
        "own", F.last(F.when(F.col("stored"), F.col("email")), ignorenulls=True).over(earlier("source_user_id")))
    one = F.col("stored").cast("int")
    moves = (states.select("batch_id", F.inline(F.array(F.struct(F.col("email"), one.alias("change")),
                                                        F.struct(F.col("own").alias("email"), (-one).alias("change")))))
             .where("email is not null").groupBy("email", "batch_id").agg(F.sum("change").alias("change")))
    held = moves.select("email", "batch_id", F.coalesce(F.sum("change").over(earlier("email")), F.lit(0)).alias("held"))
    others = F.col("held") - F.col("own").eqNullSafe(F.col("email")).cast("int")
    return (states.where("_seq is not null").join(held, ["email", "batch_id"])
            .select(*(c for c in claims.columns if c != "stored"), (F.col("last") & (others <= 0)).alias("stored"),
                    F.col("stored").alias("assumed")))
