"""People (customer_unique_id) and their orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from mercato.functions.calendar import days_between, utc_date, utc_month
from mercato.functions.text import place_key
from mercato.functions.timeparse import parse_event_time
from mercato.operators.scan import global_running_total, sequence_in_groups
from mercato.schemas import MONEY
from mercato.session import cut_lineage

def _zero():
    return F.lit(0).cast(MONEY)


def repeat_customers(orders_with_person: DataFrame) -> DataFrame:
    """People with at least two orders across their customer ids."""
    ts = F.col("order_purchase_timestamp")
    return (orders_with_person.groupBy("customer_unique_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.countDistinct("customer_id").alias("customer_ids"),
                 F.min(ts).alias("first_purchase"), F.max(ts).alias("last_purchase"),
                 F.coalesce(F.sum("total_amount"), _zero()).cast(MONEY).alias("revenue"))
            .where(F.col("orders") >= 2))


def customer_rfm_scores(orders_with_person: DataFrame, as_of: str = "2023-09-01 00:00:00") -> DataFrame:
    """Recency, frequency and monetary value per person, each scored in five bands.

    A value's band is 1 + floor(5 * L / P), with L the persons holding a strictly
    smaller value and P all persons; ties share a score. Recency is negated, so
    recent buyers score high.

    All three measures are ranked by one distributed scan: rows are (measure,
    value, persons) sorted by measure then value; since every measure ranks the
    same P persons, L is the running count before the value minus measure * P.
    """
    as_of_ts = parse_event_time(F.lit(as_of))
    people = cut_lineage(orders_with_person.where(F.col("order_purchase_timestamp").isNotNull())
              .groupBy("customer_unique_id")
              .agg(F.max("order_purchase_timestamp").alias("_last"),
                   F.count(F.lit(1)).alias("frequency"),
                   F.coalesce(F.sum("total_amount"), _zero()).cast(MONEY).alias("monetary"))
              .withColumn("recency_days", days_between(as_of_ts, F.col("_last"))))
    persons = people.agg(F.count(F.lit(1))).scalar()
    # Exact ordering keys: purchase micros (later = more recent), order counts, cents.
    measures_of = [F.unix_micros("_last"), F.col("frequency").cast("long"), (F.col("monetary") * 100).cast("long")]
    measures = F.array(*[F.struct(F.lit(i).alias("m"), v.alias("v")) for i, v in enumerate(measures_of)])
    counts = people.select(F.inline(measures)).groupBy("m", "v").agg(F.count(F.lit(1)).cast("decimal(20,0)").alias("_n"))
    ranked = global_running_total(counts, [F.col("m").asc(), F.col("v").asc()], "_n", scale=0,
                                  rank_name="_r", total_name="_upto")
    less = (F.col("_upto") - F.col("_n") - F.col("m") * persons).cast("long")
    # The least value of each band: at most five per measure, so nobody's score needs a join.
    bands = ranked.select("m", "v", less.alias("_less"), persons.cast("long").alias("_persons"))
    found = bands.selectExpr("m", "v", "CAST(1 + 5 * _less DIV _persons AS INT) AS band").groupBy("m", "band").agg(F.min("v").alias("least")).collect()

    def score(measure: int) -> Column:
        value, cuts = measures_of[measure], sorted(((r.band, r.least) for r in found if r.m == measure), reverse=True)
        return reduce(lambda e, cut: e.when(value >= cut[1], cut[0]), cuts, F.when(F.lit(False), 0)).cast("int")

    return people.select("customer_unique_id", "recency_days", F.col("frequency").cast("bigint"), "monetary",
                         score(0).alias("r_score"), score(1).alias("f_score"), score(2).alias("m_score"))


def monthly_cohort_retention(orders_with_person: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort ordering again in later months."""
    active = (orders_with_person.where(F.col("order_purchase_timestamp").isNotNull())
              .select("customer_unique_id", utc_month(F.col("order_purchase_timestamp")).alias("month"))
              .distinct())
    cohorts = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(cohorts, "customer_unique_id")
            .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
            .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).cast("double").alias("retention")))


def customer_order_gaps(orders_with_person: DataFrame) -> DataFrame:
    """Each person's orders numbered in time order, with days since the previous one.

    The numbering is split by purchase day so a very active person does not
    land in a single task.
    """
    ts = F.col("order_purchase_timestamp")
    o = orders_with_person.where(ts.isNotNull()).select("order_id", "customer_unique_id", ts)
    seq = sequence_in_groups(o, ["customer_unique_id"], ["order_purchase_timestamp", "order_id"],
                             utc_date(ts), "order_purchase_timestamp", "order_number", "_prev")
    return seq.select("order_id", "customer_unique_id", "order_number",
                      days_between(ts, F.col("_prev")).alias("days_since_previous"))


def city_variants(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Raw city spellings grouped by normal form (case, accents, spacing removed).

    Rows are counted per raw spelling first; the Python normaliser then runs
    once per distinct spelling, a set bounded by the place names.
    """
    c = (customers.where(F.col("customer_city").isNotNull())
         .groupBy(F.col("customer_city").alias("raw")).agg(F.count(F.lit(1)).alias("c_rows")))
    s = (sellers.where(F.col("seller_city").isNotNull())
         .groupBy(F.col("seller_city").alias("raw")).agg(F.count(F.lit(1)).alias("s_rows")))
    raw = (c.join(s, "raw", "full")
           .select("raw", F.coalesce("c_rows", F.lit(0)).alias("c_rows"),
                   F.coalesce("s_rows", F.lit(0)).alias("s_rows"))
           .withColumn("city_key", place_key(F.col("raw"))))
    total = F.col("c_rows") + F.col("s_rows")
    return (raw.groupBy("city_key")
            .agg(F.count(F.lit(1)).alias("raw_variants"),
                 F.sum("c_rows").cast("bigint").alias("customer_rows"),
                 F.sum("s_rows").cast("bigint").alias("seller_rows"),
                 F.min_by("raw", F.struct((-total).alias("n"), F.col("raw"))).alias("most_common_raw")))
