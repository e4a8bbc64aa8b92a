"""The silver star: a sales fact and its four dimensions.

:class:`Star` bundles the fact with the dimensions a query may use and offers the
join the OLAP plans share. A dimension is broadcast only after its row count
has been checked against a limit (Catalyst's own estimate of a joined
dimension such as products multiplies its inputs and would plan a shuffle of
the whole fact); larger dimensions, typically customers as the business
grows, are joined by shuffle. Plans that need customer attributes pre-aggregate the
fact per customer first, so a very frequent customer becomes one row before the
shuffle instead of a skewed partition; the one plan that joins every fact row
to customers uses a salted join for very frequent customers.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import models
from starloom.sources.tables import SourceFolder

# Dimension name -> (fact column, dimension key column).
DIMENSION_KEYS = {
    "date": ("DateKey", "DateKey"),
    "product": ("ProductKey", "ProductKey"),
    "customer": ("CustomerKey", "CustomerKey"),
    "territory": ("TerritoryKey", "TerritoryKey"),
}


@dataclass
class Star:
    """A fact table and its dimensions (any may be omitted when unused).

    ``broadcast_rows`` is the largest dimension (in rows) that joins by
    broadcast; the row count is checked once per dimension with a bounded
    ``limit(n + 1).count()``. Larger dimensions join by shuffle.

    The stars of several warehouses can be one: columns ``apart``, which the fact and all
    dimensions then have, are part of every join and keep the warehouses' rows apart.
    """

    fact: DataFrame
    dims: dict[str, DataFrame] = field(default_factory=dict)
    broadcast_rows: int = 500_000
    apart: tuple[str, ...] = ()
    _small: dict[str, bool] = field(default_factory=dict, repr=False)

    def is_small(self, name: str) -> bool:
        """Whether dimension ``name`` has at most ``broadcast_rows`` rows."""
        self.check_sizes([name])
        return self._small[name]

    def check_sizes(self, names) -> None:
        """Count the rows of the not yet checked dimensions ``names`` in one Spark job."""
        todo = [n for n in names if n in self.dims and n not in self._small]
        if not todo:
            return
        counts = None
        for n in todo:
            part = self.dims[n].limit(self.broadcast_rows + 1).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(n).alias("name"), "rows")
            counts = part if counts is None else counts.unionByName(part)
        for row in counts.collect():
            self._small[row.name] = row.rows <= self.broadcast_rows

    def dim(self, name: str, *columns: str) -> DataFrame:
        """A dimension without its audit column, optionally narrowed to ``columns``."""
        d = self.dims[name]
        key = DIMENSION_KEYS[name][1]
        if columns:
            wanted = [*self.apart, key] + [c for c in columns if c != key]
            return d.select(*wanted)
        return d.drop("LoadDate")

    def join(self, fact: DataFrame | None = None, how: str = "inner", hot_rows: int | None = None,
             **dims: DataFrame) -> DataFrame:
        """Join ``fact`` (default: the star's fact) to the given dimension frames.

        Keyword names are dimension names (``date``, ``product``, ``customer``,
        ``territory``); each frame must carry that dimension's key column.
        Inner joins drop facts with a NULL or unmatched key; a fact counts once
        per matching dimension row. Dimensions that pass :meth:`is_small` are
        broadcast. With ``hot_rows`` a customer dimension too large to
        broadcast is joined with :func:`salted_join`, so very frequent
        customers are spread over many tasks.
        """
        out = self.fact if fact is None else fact
        self.check_sizes(list(dims))
        for name, d in dims.items():
            fact_key, dim_key = DIMENSION_KEYS[name]
            small = name in self.dims and self.is_small(name)
            if small:
                d = F.broadcast(d)
            elif name == "customer" and hot_rows is not None and not self.apart:
                out = salted_join(out, d, fact_key, how, hot_rows)
                continue
            if fact_key == dim_key:
                out = out.join(d, [*self.apart, fact_key], how)
            else:
                out = out.join(d, out[fact_key] == d[dim_key], how).drop(d[dim_key])
        return out


def salted_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner", hot_rows: int = 1_000_000,
                salts: int = 64) -> DataFrame:
    """Equi-join on ``key`` that spreads very frequent left-side keys over ``salts`` tasks.

    Keys with at least ``hot_rows`` rows on the left (found with a partial
    aggregate) get a salt from a hash of the row's columns, which is the same
    however often a task is retried; only the right-side rows of those keys
    are copied once per salt. There are at most ``rows / hot_rows`` hot keys
    (a million keys, 8 MB, for 10**12 rows at the default), so that set is
    broadcast rather than joined by shuffling the left side on the skewed key.
    Other keys join with salt 0 as usual. Inner and left joins give exactly the
    rows of the plain join.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = (left.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") >= hot_rows)
           .select(key, F.lit(True).alias("__hot")))
    hot = F.broadcast(hot)
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in left.columns])
    tagged_left = left.join(hot, key, "left").withColumn(
        "__salt", F.when(F.col("__hot"), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0))).drop("__hot")
    tagged_right = right.join(hot, key, "left").withColumn(
        "__salt", F.explode(F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                            .otherwise(F.array(F.lit(0))))).drop("__hot")
    return tagged_left.join(tagged_right, [key, "__salt"], how).drop("__salt")


def build_star(spark: SparkSession, source_dir: str, load_ts: _dt.datetime | None = None,
               as_of: _dt.date | None = None, with_dims=("date", "product", "customer", "territory")) -> Star:
    """The star computed from raw tables in ``source_dir`` (nothing is stored)."""
    src = SourceFolder(spark, source_dir)
    load_ts = load_ts or _dt.datetime.now(_dt.timezone.utc)
    fact = models.fact_sales(src.table("order_lines"), load_ts)
    dims: dict[str, DataFrame] = {}
    if "date" in with_dims:
        dims["date"] = models.dim_date(src.table("calendar_days"), load_ts)
    if "product" in with_dims:
        dims["product"] = models.dim_product(src.table("product_master"), src.table("product_subcategories"),
                                             src.table("product_categories"), load_ts)
    if "customer" in with_dims:
        dims["customer"] = models.dim_customer(src.table("customer_master"), as_of, load_ts)
    if "territory" in with_dims:
        dims["territory"] = models.dim_territory(src.table("territories"), load_ts)
    return Star(fact, dims)
