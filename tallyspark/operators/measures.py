"""The nineteen business measures, evaluated for any grouping and slicer set.

A `Context` is the grouping columns (`by`) and the slicers (`filters`) of a
report visual. A measure may remove columns from the context (taking them
out of both the grouping and the slicers), aggregate on what remains, and
join the result back null-safely on the remaining grouping columns; a
window over already-sliced rows would be wrong whenever a removed column is
sliced.

Grouping and slicing columns are fact columns (`sale_date`,
`payment_method`, `invoice_id`, the surrogate keys) or dimension
attributes (`category`, `brand`, `product_name`, `salesperson`,
`branch_name`, `city`, `customer_name`, `customer_type`). Calendar columns
`year`, `quarter`, `month` are derived from `sale_date`, so a date missing
from the stored date table still has its period.

Slicers: a value list (exact membership; `None` in the list also keeps
nulls), or for `sale_date` a `(from, to)` date range. Date slicers pick the days
that a time measure is asked for; they never cut the history it looks back on.

Every aggregate runs on fact lines with only the dimensions it needs joined;
results are bounded by the number of groups, and ranks are computed per
partition of the remaining grouping columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import month_index, shift_keep_month_end
from tallyspark.functions.numeric import ratio
from tallyspark.operators.star import ATTRIBUTE_HOME, Star, attach
from tallyspark.operators.time_intel import calendar
from tallyspark.session import stage

DATE_PARTS = ("year", "quarter", "month")
DATE_COLUMNS = ("sale_date",) + DATE_PARTS
MONEY_SUM = "decimal(22,2)"

Slicer = Sequence[object] | tuple[date | str, date | str]


@dataclass(frozen=True)
class Context:
    """Grouping columns and slicers of one evaluation."""

    by: tuple[str, ...] = ()
    filters: Mapping[str, Slicer] = field(default_factory=dict)

    def remove(self, *cols: str) -> "Context":
        drop = set(cols)
        return Context(tuple(c for c in self.by if c not in drop),
                       {k: v for k, v in self.filters.items() if k not in drop})

    def replace(self, col: str, slicer: Slicer) -> "Context":
        return Context(self.by, {**dict(self.filters), col: slicer})

    def without_dates(self) -> "Context":
        return self.remove(*DATE_COLUMNS)


def _slicer_condition(col: str, slicer: Slicer) -> Column:
    c = F.col(col)
    if col == "sale_date":
        lo, hi = slicer
        return c.between(F.lit(str(lo)).cast("date"), F.lit(str(hi)).cast("date"))
    values = [v for v in slicer if v is not None]
    cond = c.isin(*values) if values else F.lit(False)
    if any(v is None for v in slicer):
        cond = cond | c.isNull()
    return cond


class MeasureEngine:
    """Evaluates measures over one star."""

    def __init__(self, star: Star):
        self.star = star

    # -- lines in a context ------------------------------------------------

    def lines(self, ctx: Context, extra: Sequence[str] = ()) -> DataFrame:
        """Fact lines with the columns the context needs, slicers applied."""
        needed = list(dict.fromkeys([*ctx.by, *ctx.filters, *extra]))
        df = self.star.fact_sales
        dims: dict[str, list[str]] = {}
        for c in needed:
            if c in ATTRIBUTE_HOME and ATTRIBUTE_HOME[c] != "dim_date":
                dims.setdefault(ATTRIBUTE_HOME[c], []).append(c)
        for table, cols in dims.items():
            df = attach(df, self.star.table(table), table, cols)
        derived = {p: getattr(F, p)("sale_date") for p in DATE_PARTS if p in needed}
        if derived:
            df = df.withColumns(derived)
        for col, slicer in ctx.filters.items():
            df = df.where(_slicer_condition(col, slicer))
        return df

    def _agg(self, ctx: Context, *aggs: Column) -> DataFrame:
        return self.lines(ctx).groupBy(*ctx.by).agg(*aggs)

    @staticmethod
    def _join_back(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
        if not keys:
            # `right` is a single-row aggregate: attach its values as subqueries.
            extra = [c for c in right.columns if c not in left.columns]
            return left.withColumns({c: right.select(c).scalar() for c in extra})
        cond = F.lit(True)
        r = right
        for k in keys:
            r = r.withColumnRenamed(k, f"__r_{k}")
        for k in keys:
            cond = cond & left[k].eqNullSafe(r[f"__r_{k}"])
        return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])

    # -- core --------------------------------------------------------------

    def core_measures(self, ctx: Context, *names: str) -> DataFrame:
        """Measures that are plain aggregates, as columns of one aggregate."""
        invoices = F.count_distinct("invoice_id")
        aggregates = {
            "total_revenue": F.sum("total_price").cast(MONEY_SUM),
            "total_units": F.sum("quantity").cast("long"),
            "invoice_count": invoices.cast("long"),
            "avg_sale_value": ratio(F.sum("total_price"), invoices),
            "avg_unit_price": ratio(F.sum(F.col("unit_price").cast("double")), F.count("unit_price")),
            "avg_basket_size": ratio(F.sum("quantity"), invoices),
        }
        return self._agg(ctx, *[aggregates[n].alias(n) for n in names])

    def total_revenue(self, ctx: Context) -> DataFrame:
        return self.core_measures(ctx, "total_revenue")

    def total_units(self, ctx: Context) -> DataFrame:
        return self.core_measures(ctx, "total_units")

    def invoice_count(self, ctx: Context) -> DataFrame:
        return self.core_measures(ctx, "invoice_count")

    def avg_sale_value(self, ctx: Context) -> DataFrame:
        return self.core_measures(ctx, "avg_sale_value")

    def avg_unit_price(self, ctx: Context) -> DataFrame:
        return self.core_measures(ctx, "avg_unit_price")

    def avg_basket_size(self, ctx: Context) -> DataFrame:
        return self.core_measures(ctx, "avg_basket_size")

    def by_day(self) -> "MeasureEngine":
        """An engine over stored daily revenue, for contexts of dates alone."""
        daily = self.star.fact_sales.groupBy("sale_date").agg(F.sum("total_price").alias("total_price"))
        return MeasureEngine(replace(self.star, fact_sales=stage(daily, "daily_revenue")))

    # -- time intelligence: any date columns in `by`, or none -----------------

    def _visible_days(self, ctx: Context) -> tuple[DataFrame, list[str]]:
        """The calendar days that pass the date slicers, with the date columns that group them."""
        days = calendar(self.star.fact_sales).select(F.col("date_key").alias("sale_date"), *DATE_PARTS)
        for col in DATE_COLUMNS:
            if col in ctx.filters:
                days = days.where(_slicer_condition(col, ctx.filters[col]))
        return days, [c for c in ctx.by if c in DATE_COLUMNS]

    def _daily_history(self, ctx: Context) -> tuple[DataFrame, list[str]]:
        """Revenue per other grouping column and `day`, past all date slicers."""
        others = [c for c in ctx.by if c not in DATE_COLUMNS]
        daily = self.lines(ctx.without_dates()).groupBy(*others, F.col("sale_date").alias("day")).agg(
            F.sum("total_price").alias("revenue"))
        return daily, others

    def _sum_visible(self, ctx: Context, name: str, years_later: int = 0) -> DataFrame:
        """Revenue of each group's visible days, or of the days so many years before them.

        Longer periods that reach the end of February take in the leap day of the
        year before; a single 28 February stands against one day.
        """
        days, dates = self._visible_days(ctx)
        daily, others = self._daily_history(ctx)
        if "sale_date" in dates:
            matched = daily.join(days.withColumn("day", F.add_months("sale_date", -12 * years_later)), "day")
        else:
            matched = daily.withColumn("sale_date", F.add_months("day", 12 * years_later)).join(days, "sale_date")
        return matched.groupBy(*others, *dates).agg(
            F.sum("revenue").cast(MONEY_SUM).alias(name)).where(F.col(name).isNotNull())

    def revenue_ly(self, ctx: Context) -> DataFrame:
        return self._sum_visible(ctx, "revenue_ly", 1).select(*ctx.by, "revenue_ly")

    def revenue_yoy(self, ctx: Context) -> DataFrame:
        last = self._sum_visible(ctx, "revenue_ly", 1)
        both = self._join_back(last, self._sum_visible(ctx, "revenue"), ctx.by, "left")
        ly = F.col("revenue_ly").cast("double")
        change = F.try_divide(F.coalesce(F.col("revenue"), F.lit(0)).cast("double") - ly, ly)
        return both.select(*ctx.by, change.alias("revenue_yoy")).where(F.col("revenue_yoy").isNotNull())

    def _sum_to_last_day(self, ctx: Context, name: str, months: int, start: Callable[[Column], Column]) -> DataFrame:
        """Revenue from `start(last)` through the last visible day of each group.

        `start` must lie in one of the `months` months that end with the last
        day's; days meet the last days they may count for by month, so no
        day is compared with all periods.
        """
        days, dates = self._visible_days(ctx)
        daily, others = self._daily_history(ctx)
        last = days.groupBy(*dates).agg(F.max("sale_date").alias("last")).where(F.col("last").isNotNull()).withColumn(
            "mi", month_index(F.year("last"), F.month("last")))
        ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
        spread = daily.select("*", ahead.alias("ahead")).withColumn(
            "mi", month_index(F.year("day"), F.month("day")) + F.col("ahead"))
        return (
            spread.join(last, "mi").where(F.col("day").between(start(F.col("last")), F.col("last")))
            .groupBy(*others, *dates).agg(F.sum("revenue").cast(MONEY_SUM).alias(name))
            .where(F.col(name).isNotNull()).select(*ctx.by, name)
        )

    def revenue_mtd(self, ctx: Context) -> DataFrame:
        return self._sum_to_last_day(ctx, "revenue_mtd", 1, lambda last: F.trunc(last, "month"))

    def revenue_qtd(self, ctx: Context) -> DataFrame:
        return self._sum_to_last_day(ctx, "revenue_qtd", 3, lambda last: F.trunc(last, "quarter"))

    def revenue_ytd(self, ctx: Context) -> DataFrame:
        return self._sum_to_last_day(ctx, "revenue_ytd", 12, lambda last: F.trunc(last, "year"))

    def rolling_3m_revenue(self, ctx: Context) -> DataFrame:
        return self._sum_to_last_day(
            ctx, "rolling_3m_revenue", 4, lambda last: F.date_add(shift_keep_month_end(last, -3), 1))

    # -- ranking and contribution ------------------------------------------

    def _rank_over(self, ctx: Context, member: str, name: str) -> DataFrame:
        """Rank of each member among all members by revenue, ties sharing a rank.

        Members without sales count as 0, so they rank ahead of members with
        negative revenue. The member's own slicer is removed before ranking
        and applied to the ranked rows afterwards. Grouped by the member
        alone, every member of the dimension gets a row; with other grouping
        columns, each group ranks its sold members, and the unsold ones are
        counted, not listed.
        """
        if member not in ctx.by:
            raise ValueError(f"{name} needs {member} in the grouping")
        reduced = ctx.remove(member)
        others = list(reduced.by)
        table = ATTRIBUTE_HOME[member]
        members = self.star.table(table).where(F.col(member).isNotNull())
        names = members.select(member).distinct()
        # Every name is ranked; those that the dimension's own slicers leave out are not listed.
        listed = members
        for col, slicer in ctx.filters.items():
            if ATTRIBUTE_HOME.get(col) == table:
                listed = listed.where(_slicer_condition(col, slicer))
        rev = (
            self.lines(reduced, extra=[member]).where(F.col(member).isNotNull())
            .groupBy(*others, member).agg(F.sum("total_price").alias("r"))
        )
        if not others:
            filled = names.join(rev, member, "left")
            w = Window.orderBy(F.coalesce(F.col("r"), F.lit(0)).desc())
            ranked = filled.select(member, F.rank().over(w).alias(name))
        else:
            n_names = names.select(F.count(F.lit(1))).scalar()
            group = Window.partitionBy(*others)
            w = group.orderBy(F.col("r").desc())
            unsold = n_names - F.count(F.lit(1)).over(group)
            rank = F.rank().over(w) + F.when(F.col("r") < 0, unsold).otherwise(F.lit(0))
            ranked = rev.select(*others, member, rank.cast("int").alias(name))
        return ranked.join(listed.select(member).distinct(), member, "left_semi").select(*ctx.by, name)

    def product_rank(self, ctx: Context) -> DataFrame:
        return self._rank_over(ctx, "product_name", "product_rank")

    def branch_rank(self, ctx: Context) -> DataFrame:
        return self._rank_over(ctx, "branch_name", "branch_rank")

    def pct_of_total_revenue(self, ctx: Context) -> DataFrame:
        grand = self.star.fact_sales.select(F.sum("total_price")).scalar()
        g = self._agg(ctx, F.sum("total_price").alias("r"))
        return g.select(*ctx.by, ratio(F.col("r"), grand).alias("pct_of_total_revenue"))

    def top_salesperson_revenue(self, ctx: Context) -> DataFrame:
        reduced = ctx.remove("salesperson")
        others = list(reduced.by)
        per = self.lines(reduced, extra=["salesperson"]).groupBy(*others, "salesperson").agg(
            F.sum("total_price").alias("r"))
        best = per.withColumn("best", F.max("r").over(Window.partitionBy(*others)))
        top = best.where(F.col("r") == F.col("best")).groupBy(*others).agg(
            F.sum("r").cast(MONEY_SUM).alias("top_salesperson_revenue"))
        if "salesperson" in ctx.by:
            g = self._agg(ctx, F.count(F.lit(1)).alias("__n")).drop("__n")
            return self._join_back(g, top, others, "left").select(*ctx.by, "top_salesperson_revenue")
        return top.select(*ctx.by, "top_salesperson_revenue")

    def category_share(self, ctx: Context) -> DataFrame:
        g = self._agg(ctx, F.sum("total_price").alias("r"))
        reduced = ctx.remove("product_id", "product_name", "brand")
        den = self._agg(reduced, F.sum("total_price").alias("d"))
        joined = self._join_back(g, den, list(reduced.by), "left")
        return joined.select(*ctx.by, ratio(F.col("r"), F.col("d")).alias("category_share"))

    def repeat_customer_flag(self, ctx: Context) -> DataFrame:
        reduced = ctx.remove("customer_name", "customer_type")
        g = self._agg(reduced, F.count_distinct("invoice_id").alias("n"))
        base = self._agg(ctx, F.count(F.lit(1)).alias("__n")).drop("__n")
        joined = self._join_back(base, g, list(reduced.by), "left")
        return joined.select(*ctx.by, (F.col("n") > 1).alias("repeat_customer_flag"))

    def cash_sales_pct(self, ctx: Context, cash_label: str = "Cash") -> DataFrame:
        total = self._agg(ctx, F.sum("total_price").alias("t"))
        cash_ctx = ctx.remove("payment_method").replace("payment_method", [cash_label])
        cash = self._agg(cash_ctx, F.sum("total_price").alias("c"))
        joined = self._join_back(total, cash, list(cash_ctx.by), "left")
        return joined.select(*ctx.by, ratio(F.col("c"), F.col("t")).alias("cash_sales_pct"))

    def evaluate(self, measure: str, ctx: Context) -> DataFrame:
        return getattr(self, measure)(ctx)


CORE_MEASURES = [
    "total_revenue", "total_units", "invoice_count", "avg_sale_value", "avg_unit_price", "avg_basket_size",
]
TIME_MEASURES = ["revenue_ly", "revenue_yoy", "revenue_mtd", "revenue_qtd", "revenue_ytd", "rolling_3m_revenue"]
MEASURES = [
    "total_revenue", "total_units", "invoice_count", "avg_sale_value", "avg_unit_price",
    "revenue_ly", "revenue_yoy", "revenue_mtd", "revenue_qtd", "revenue_ytd", "rolling_3m_revenue",
    "product_rank", "pct_of_total_revenue", "top_salesperson_revenue", "category_share",
    "avg_basket_size", "repeat_customer_flag", "cash_sales_pct", "branch_rank",
]
