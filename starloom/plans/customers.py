"""Who the customers are and what they will do: shared identities, segments, repurchases."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import columns as C
from starloom.operators.components import connected_components
from starloom.session import run_folder

SEGMENTS = 5
WINDOW_DAYS = 90
_HABITS = ("since_last", "since_first", "days", "days_in_year", "days_in_window", "pace", "last_by_days",
           "since_last_squared", "days_squared")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to shared storage: models read them many times."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def identity_groups(customers: DataFrame) -> DataFrame:
    """Customer keys that belong to one person, because they share an e-mail address or a chain of them.

    ``customers`` has a row for each known (``CustomerKey``, ``EmailAddress``), old ones included.
    Letter case and white space around an address don't matter; a text without ``@`` is no
    address. Each address links its keys to its smallest one, so a shared address with many
    keys gives as many links, not all pairs.
    """
    address = F.regexp_replace(F.lower("EmailAddress"), r"(?U)^\s+|\s+$", "")
    known = _stored(customers.select("CustomerKey", F.when(address.contains("@"), address).alias("address")).distinct(),
                    "customer-addresses")
    lowest = (known.where("address IS NOT NULL").groupBy("address")
              .agg(F.min("CustomerKey").alias("b"), F.count(F.lit(1)).alias("keys")).where("keys > 1"))
    links = known.join(lowest, "address").select(F.col("CustomerKey").alias("a"), "b")
    people = connected_components(links, "customer-links")
    sizes = people.groupBy("component").agg(F.count(F.lit(1)).alias("keys"))
    people = people.join(sizes, "component").withColumnRenamed("id", "CustomerKey")
    return (known.select("CustomerKey").distinct().join(people, "CustomerKey", "left")
            .select("CustomerKey", F.coalesce("component", "CustomerKey").alias("person_key"),
                    F.coalesce("keys", F.lit(1)).cast("long").alias("person_keys")))


def segments(fact: DataFrame, count: int = SEGMENTS, seed: int = 7) -> DataFrame:
    """Customers in ``count`` groups of similar recency, frequency and spending; group 1 spends most on average.

    Groups are found by k-means over the logarithms of the three measures, each scaled to the
    same spread. Returns and credits count as no spending. Fewer distinct customers than groups
    give fewer groups.
    """
    day = C.parse_date("OrderDate")
    buying = fact.groupBy("CustomerKey").agg(
        F.max(day).alias("last"), F.countDistinct("OrderNumber").alias("orders"), F.sum("SalesAmount").alias("sales"))
    latest = fact.agg(F.max(day)).first()[0]
    measured = _stored(buying.select("CustomerKey", F.datediff(F.lit(latest), "last").alias("days_since"), "orders", "sales"),
                       "customer-measures")
    columns = ["CustomerKey", "days_since", "orders", "sales"]
    count = min(count, measured.select(*columns[1:]).distinct().limit(count).count())
    if count < 2:
        return measured.select(*columns, F.lit(1).alias("segment"))
    logs = [F.log1p(F.greatest(F.col(c), F.lit(0))).alias(f"__{c}") for c in columns[1:]]
    raw = VectorAssembler(inputCols=[f"__{c}" for c in columns[1:]], outputCol="__raw").transform(
        measured.select(*columns, *logs))
    scaled = StandardScaler(inputCol="__raw", outputCol="features", withMean=True).fit(raw).transform(raw)
    # As many starting steps as groups, so that even a few customers give a start for each group.
    model = KMeans(k=count, seed=seed, maxIter=200, tol=1e-6, initSteps=count).fit(scaled)
    grouped = model.transform(scaled)
    by_sales = grouped.groupBy("prediction").agg(F.avg("sales").alias("mean")).orderBy(F.desc("mean"), "prediction")
    rank = F.array(*[F.lit(r["prediction"]) for r in by_sales.collect()])  # one for each group
    return grouped.select(*columns, F.array_position(rank, F.col("prediction")).cast("int").alias("segment"))


def buying_habits(visits: DataFrame, starts: dict[str, dt.date], days: int = WINDOW_DAYS) -> DataFrame:
    """What was known of each customer when a window of ``days`` began, and whether it ``bought`` in the window.

    ``visits`` has one row for each customer and day with a purchase. Each ``part`` of
    ``starts`` gives a row for every customer with a purchase before its window.
    """
    start, day = F.col("start"), F.col("day")
    parts = F.explode(F.create_map(*[F.lit(v) for pair in starts.items() for v in pair])).alias("part", "start")

    def since(length: int) -> F.Column:
        return F.count(F.when((day < start) & (day >= F.date_sub(start, length)), 1))

    past = F.when(day < start, day)
    known = visits.select("CustomerKey", "day", parts).groupBy("part", "start", "CustomerKey").agg(
        F.max(past).alias("last"), F.min(past).alias("first"), F.count(past).alias("n"),
        since(365).alias("year"), since(days).alias("recent"),
        F.max((day >= start) & (day < F.date_add(start, days))).alias("bought")).where("last IS NOT NULL")
    last, n = F.log1p(F.datediff("start", "last")), F.log1p("n")
    first = F.datediff("start", "first")
    values = (last, F.log1p(first), n, F.log1p("year"), F.log1p("recent"), F.col("n") / (first + days), last * n,
              last * last, n * n)
    return known.select("part", "CustomerKey", "bought", *[v.alias(c) for v, c in zip(values, _HABITS)])


def repurchase_forecast(fact: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """The chance that each customer buys again in the next ``days``, and a test on the last known ones.

    Each forecast comes from a logistic regression fitted on the window before: the test
    on the ``days`` before the test window, the future on the test window itself. So no
    forecast has seen a purchase of its own window.
    """
    visits = fact.select("CustomerKey", C.parse_date("OrderDate").alias("day")).distinct()
    latest = fact.agg(F.max(C.parse_date("OrderDate"))).first()[0]
    future = (latest or dt.date(2000, 1, 1)) + dt.timedelta(1)
    starts = {part: future - dt.timedelta(back * days) for back, part in enumerate(("future", "test", "before"))}
    habits = _stored(buying_habits(visits, starts, days), "buying-habits")
    habits = VectorAssembler(inputCols=list(_HABITS), outputCol="features").transform(habits)

    def forecast(part: str, learned_from: str) -> DataFrame:
        rows = habits.where(F.col("part") == part)
        seen = habits.where(F.col("part") == learned_from).withColumn("label", F.col("bought").cast("double"))
        customers, buyers = seen.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        if 0 < buyers < customers:
            model = LogisticRegression(regParam=1e-3, maxIter=200).fit(seen)
            rows = model.transform(rows).withColumn("chance", vector_to_array("probability")[1])
        else:  # nothing to tell buyers by
            rows = rows.withColumn("chance", F.lit((buyers + 1) / (customers + 2)))
        bought = F.col("bought") if part == "test" else F.lit(None).cast("boolean")
        return rows.select("part", "CustomerKey", bought.alias("bought"), F.col("chance").alias("probability"))

    return forecast("test", "before").union(forecast("future", "test"))
