"""The component cost model and the price estimates built on it.

Each list price is split by fixed shares (``cost_shares``): 15% screen size, 10%
resolution, 20% CPU, 10% RAM, 10% storage, 15% GPU, 5% OS and 15% overhead in
the shipped table.  A component value's cost is its share of the mean price of
the rows carrying it, and an estimate adds the seven looked-up costs and the
overhead.

The model is fitted once: one unpivot (a single Expand) feeds one partial
aggregation keyed by (component, value), so the catalog is scanned and shuffled
once whatever the number of components.  The fitted table is checkpointed and
size-checked before it is broadcast to the seven lookups, which then run
map-side on the scored table without shuffling it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapis.functions.numeric import mean_share
from lapis.functions.schema import COMPONENTS
from lapis.functions.small import SmallTable, materialize

OVERHEAD = "overhead"


def _share_of(component: Column, shares: dict[str, int]) -> Column:
    pairs = []
    for name in COMPONENTS + (OVERHEAD,):
        pairs += [F.lit(name), F.lit(int(shares[name]))]
    return F.create_map(*pairs)[component]


def _labels(catalog: DataFrame, ids: list[str], with_overhead: bool = False) -> DataFrame:
    """(ids..., component, value) for every non-null label of every component.

    ``with_overhead`` adds one more pair per row, ``("overhead", "")``, so that
    the same aggregation also yields the catalog-wide price sum and row count.
    """
    labels = list(COMPONENTS)
    projected = catalog.select(*ids, *COMPONENTS)
    if with_overhead:
        projected = projected.withColumn(OVERHEAD, F.lit(""))
        labels.append(OVERHEAD)
    return projected.unpivot(ids, labels, "component", "value").where(F.col("value").isNotNull())


def price_allocation(catalog: DataFrame, shares: dict[str, int]) -> DataFrame:
    """Each row's price split into the seven component shares and the overhead."""
    parts = [
        ((F.col("price") * F.lit(int(shares[c]))).cast("double") / F.lit(100.0)).alias(
            f"{c}_cost"
        )
        for c in COMPONENTS + ("overhead",)
    ]
    return catalog.select("listing_id", "price", *parts)


PRICE_ALLOCATION_SQL = """
SELECT listing_id, price,
  CAST(price * (SELECT share_pct FROM cost_shares WHERE component = 'inches') AS DOUBLE) / 100 AS inches_cost,
  CAST(price * (SELECT share_pct FROM cost_shares WHERE component = 'screen_resolution') AS DOUBLE) / 100 AS screen_resolution_cost,
  CAST(price * (SELECT share_pct FROM cost_shares WHERE component = 'cpu') AS DOUBLE) / 100 AS cpu_cost,
  CAST(price * (SELECT share_pct FROM cost_shares WHERE component = 'ram') AS DOUBLE) / 100 AS ram_cost,
  CAST(price * (SELECT share_pct FROM cost_shares WHERE component = 'memory') AS DOUBLE) / 100 AS memory_cost,
  CAST(price * (SELECT share_pct FROM cost_shares WHERE component = 'gpu') AS DOUBLE) / 100 AS gpu_cost,
  CAST(price * (SELECT share_pct FROM cost_shares WHERE component = 'os') AS DOUBLE) / 100 AS os_cost,
  CAST(price * (SELECT share_pct FROM cost_shares WHERE component = 'overhead') AS DOUBLE) / 100 AS overhead_cost
FROM listings
"""


def component_costs(
    catalog: DataFrame, shares: dict[str, int], by: tuple[str, ...] = (), with_overhead: bool = False
) -> DataFrame:
    """Mean price share of each value of each component, not weighted by sales.

    ``by`` adds grouping columns, fitting one model per group (per year, per
    brand).  A null label is left out of its own component only.
    ``with_overhead`` adds the row ``("overhead", "")`` holding the overhead
    share of the mean price over all rows (of each group).
    """
    labels = _labels(catalog, list(by) + ["price"], with_overhead)
    fitted = labels.groupBy(*by, "component", "value").agg(
        F.count(F.lit(1)).alias("listing_rows"), F.sum("price").alias("_price_sum")
    )
    return fitted.select(
        *by,
        "component",
        "value",
        "listing_rows",
        mean_share(F.col("_price_sum"), F.col("listing_rows"), _share_of(F.col("component"), shares)).alias("cost"),
    )


_UNPIVOT_SQL = " UNION ALL ".join(
    f"SELECT {{by}}'{c}' AS component, {c} AS value, price FROM listings WHERE {c} IS NOT NULL"
    for c in COMPONENTS
)

COMPONENT_COSTS_SQL = f"""
WITH l AS ({_UNPIVOT_SQL.format(by="")})
SELECT l.component, value, COUNT(*) AS listing_rows,
       CAST(SUM(price) * MAX(s.share_pct) AS DOUBLE) / (100 * COUNT(*)) AS cost
FROM l JOIN cost_shares s ON s.component = l.component
GROUP BY l.component, value
"""

COMPONENT_COSTS_BY_YEAR_SQL = f"""
WITH l AS ({_UNPIVOT_SQL.format(by="year, ")})
SELECT year, l.component, value, COUNT(*) AS listing_rows,
       CAST(SUM(price) * MAX(s.share_pct) AS DOUBLE) / (100 * COUNT(*)) AS cost
FROM l JOIN cost_shares s ON s.component = l.component
GROUP BY year, l.component, value
"""


def overhead_cost(catalog: DataFrame, shares: dict[str, int], by: tuple[str, ...] = ()) -> DataFrame:
    """The overhead share of the mean catalog price; one row, null when empty."""
    grouped = catalog.groupBy(*by) if by else catalog.groupBy()
    return grouped.agg(
        mean_share(F.sum("price"), F.count(F.lit(1)), int(shares["overhead"])).alias("overhead")
    )


OVERHEAD_COST_SQL = """
SELECT CASE WHEN COUNT(*) > 0 THEN CAST(SUM(price) * (SELECT share_pct FROM cost_shares WHERE component = 'overhead') AS DOUBLE) / (100 * COUNT(*)) END AS overhead
FROM listings
"""


def component_options(catalog: DataFrame) -> DataFrame:
    """Distinct labels of each component, numbered in descending code-point order.

    The window runs over distinct labels, a bounded vocabulary per component.
    """
    distinct = _labels(catalog, []).distinct()
    w = Window.partitionBy("component").orderBy(F.desc("value"))
    return distinct.select(
        "component", F.row_number().over(w).cast("int").alias("position"), "value"
    )


COMPONENT_OPTIONS_SQL = f"""
WITH d AS (SELECT DISTINCT component, value FROM ({_UNPIVOT_SQL.format(by="")}))
SELECT component, CAST(ROW_NUMBER() OVER (PARTITION BY component ORDER BY value DESC) AS INTEGER) AS position, value
FROM d
"""


def component_value_popularity(catalog: DataFrame) -> DataFrame:
    """Rows and units carrying each component value, and its share of all units."""
    labels = _labels(catalog, ["sales"])
    counts = labels.groupBy("component", "value").agg(
        F.count(F.lit(1)).alias("listing_rows"), F.sum("sales").alias("total_sales")
    )
    grand = catalog.agg(F.sum("sales")).scalar()
    return counts.withColumn(
        "sales_share",
        F.when(grand != 0, F.col("total_sales").cast("double") / grand.cast("double")),
    )


COMPONENT_VALUE_POPULARITY_SQL = f"""
WITH l AS ({_UNPIVOT_SQL.format(by="sales, ")}),
     g AS (SELECT SUM(sales) AS grand FROM listings)
SELECT component, value, COUNT(*) AS listing_rows, CAST(SUM(sales) AS BIGINT) AS total_sales,
       CASE WHEN MAX(g.grand) <> 0 THEN CAST(SUM(sales) AS DOUBLE) / CAST(MAX(g.grand) AS DOUBLE) END AS sales_share
FROM l, g GROUP BY component, value
"""


@dataclass(frozen=True)
class CostModel:
    """A fitted cost model: per-label costs and the overhead.

    ``costs`` holds (component, value, cost), materialized and size-checked;
    ``overhead`` is a single number (null for an empty catalog).
    """

    costs: SmallTable
    overhead: float | None


def fit_cost_model(catalog: DataFrame, shares: dict[str, int]) -> CostModel:
    """Fit the cost model once: one scan and one shuffle give costs and overhead."""
    costs = materialize(
        component_costs(catalog, shares, with_overhead=True).select("component", "value", "cost")
    )
    found = costs.df.where(F.col("component") == OVERHEAD).select("cost").collect()
    overhead = found[0]["cost"] if found else None
    return CostModel(costs, overhead)


def lookup_costs(scored: DataFrame, costs: SmallTable, keys: tuple[str, ...] = ()) -> DataFrame:
    """Attach ``_<component>_cost`` for the seven labels of ``scored``.

    Labels match by exact text; a null or unknown label gets a null cost.
    ``keys`` are extra equality keys shared by ``scored`` and the cost table,
    such as the brand a model was fitted on.
    """
    out = scored
    for c in COMPONENTS:
        side = costs.df.where(F.col("component") == c).select(
            *keys, F.col("value").alias(c), F.col("cost").alias(f"_{c}_cost")
        )
        side = F.broadcast(side) if costs.broadcastable else side
        out = out.join(side, on=[*keys, c], how="left")
    return out.select(*scored.columns, *_cost_columns())


def summed_estimate(overhead: Column) -> Column:
    """The seven looked-up costs added left to right, then the overhead."""
    total = F.col(f"_{COMPONENTS[0]}_cost")
    for c in COMPONENTS[1:]:
        total = total + F.col(f"_{c}_cost")
    return total + overhead


def _cost_columns() -> list[str]:
    return [f"_{c}_cost" for c in COMPONENTS]


def estimate_price(configs: DataFrame, model: CostModel) -> DataFrame:
    """Score configurations with the model; keeps their columns, adds ``estimated_price``.

    ``estimated_price`` is null when any label is null or unknown to the catalog.
    """
    overhead = F.lit(model.overhead).cast("double")
    scored = lookup_costs(configs, model.costs)
    return scored.withColumn("estimated_price", summed_estimate(overhead)).drop(*_cost_columns())


def distinct_requests(configs: DataFrame) -> DataFrame:
    """Requests with retries removed: retried rows repeat their config_id exactly."""
    return configs.dropDuplicates(["config_id"])


def estimate_config_prices(configs: DataFrame, catalog: DataFrame, shares: dict[str, int]) -> DataFrame:
    """Price every distinct request with a model fitted once on the whole catalog."""
    model = fit_cost_model(catalog, shares)
    requests = distinct_requests(configs).select("config_id", *COMPONENTS)
    return estimate_price(requests, model)


_LOOKUP_SQL = "".join(
    f" LEFT JOIN (SELECT value, cost FROM cc WHERE component = '{c}') k_{c} ON k_{c}.value = q.{c}"
    for c in COMPONENTS
)
_SUM_SQL = " + ".join(f"k_{c}.cost" for c in COMPONENTS) + " + (SELECT overhead FROM oh)"

ESTIMATE_CONFIG_PRICES_SQL = f"""
WITH cc AS ({COMPONENT_COSTS_SQL}), oh AS ({OVERHEAD_COST_SQL}),
     q AS (SELECT DISTINCT config_id, inches, screen_resolution, cpu, ram, memory, gpu, os FROM configurations)
SELECT q.config_id, q.inches, q.screen_resolution, q.cpu, q.ram, q.memory, q.gpu, q.os,
       {_SUM_SQL} AS estimated_price
FROM q{_LOOKUP_SQL}
"""


def estimate_catalog_configurations(catalog: DataFrame, shares: dict[str, int]) -> DataFrame:
    """Score every distinct configuration found in the catalog itself."""
    model = fit_cost_model(catalog, shares)
    configs = catalog.groupBy(*COMPONENTS).agg(F.count(F.lit(1)).alias("listing_rows"))
    return estimate_price(configs, model)


ESTIMATE_CATALOG_CONFIGURATIONS_SQL = f"""
WITH cc AS ({COMPONENT_COSTS_SQL}), oh AS ({OVERHEAD_COST_SQL}),
     q AS (SELECT inches, screen_resolution, cpu, ram, memory, gpu, os, COUNT(*) AS listing_rows
           FROM listings GROUP BY ALL)
SELECT q.inches, q.screen_resolution, q.cpu, q.ram, q.memory, q.gpu, q.os, q.listing_rows,
       {_SUM_SQL} AS estimated_price
FROM q{_LOOKUP_SQL}
"""


def estimate_config_prices_by_brand(
    configs: DataFrame, catalog: DataFrame, shares: dict[str, int]
) -> DataFrame:
    """Price each request with a model fitted only on its preferred brand's rows.

    A null brand means any brand: the model fitted on the whole catalog.  Both
    kinds of model sit in one table keyed by ``(_any, _brand)``, so one set of
    seven lookups serves every request.
    """
    per_brand = component_costs(catalog, shares, by=("company",), with_overhead=True).select(
        F.lit(False).alias("_any"), F.col("company").alias("_brand"), "component", "value", "cost"
    )
    overall = component_costs(catalog, shares, with_overhead=True).select(
        F.lit(True).alias("_any"), F.lit("").alias("_brand"), "component", "value", "cost"
    )
    costs = materialize(per_brand.unionByName(overall))
    overheads = materialize(
        costs.df.where(F.col("component") == OVERHEAD).select(
            "_any", "_brand", F.col("cost").alias("overhead")
        )
    )
    requests = distinct_requests(configs).select(
        "config_id",
        "brand",
        F.col("brand").isNull().alias("_any"),
        F.coalesce(F.col("brand"), F.lit("")).alias("_brand"),
        *COMPONENTS,
    )
    keys = ("_any", "_brand")
    with_overhead = requests.join(overheads.side(), on=list(keys), how="left")
    scored = lookup_costs(with_overhead, costs, keys)
    return scored.select(
        "config_id", "brand", summed_estimate(F.col("overhead")).alias("estimated_price")
    )


ESTIMATE_CONFIG_PRICES_BY_BRAND_SQL = f"""
WITH l AS ({_UNPIVOT_SQL.format(by="company, ")}),
     cb AS (SELECT company, l.component, value,
                   CAST(SUM(price) * MAX(s.share_pct) AS DOUBLE) / (100 * COUNT(*)) AS cost
            FROM l JOIN cost_shares s ON s.component = l.component GROUP BY company, l.component, value),
     ca AS ({COMPONENT_COSTS_SQL}),
     ob AS (SELECT company, CAST(SUM(price) * (SELECT share_pct FROM cost_shares WHERE component = 'overhead') AS DOUBLE) / (100 * COUNT(*)) AS overhead
            FROM listings GROUP BY company),
     oa AS ({OVERHEAD_COST_SQL}),
     q AS (SELECT DISTINCT config_id, brand, inches, screen_resolution, cpu, ram, memory, gpu, os FROM configurations)
SELECT q.config_id, q.brand,
       """ + " + ".join(
    f"(CASE WHEN q.brand IS NULL THEN (SELECT cost FROM ca WHERE ca.component = '{c}' AND ca.value = q.{c})"
    f" ELSE (SELECT cost FROM cb WHERE cb.company = q.brand AND cb.component = '{c}' AND cb.value = q.{c}) END)"
    for c in COMPONENTS
) + """
       + (CASE WHEN q.brand IS NULL THEN (SELECT overhead FROM oa) ELSE (SELECT overhead FROM ob WHERE ob.company = q.brand) END)
       AS estimated_price
FROM q
"""


def unpriceable_configurations(configs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests the cost model cannot price, naming the missing components.

    A label is unknown when it is null or never appears in that catalog column.
    ``missing`` lists those components in pricing order.
    """
    known = materialize(
        _labels(catalog, []).distinct().select("component", "value", F.lit(1.0).alias("cost"))
    )
    requests = distinct_requests(configs).select("config_id", *COMPONENTS)
    flagged = lookup_costs(requests, known)
    missing = F.filter(
        F.array(*[F.when(F.col(f"_{c}_cost").isNull(), F.lit(c)) for c in COMPONENTS]),
        lambda x: x.isNotNull(),
    )
    return (
        flagged.select("config_id", missing.alias("missing"))
        .withColumn("missing_count", F.size("missing").cast("int"))
        .where(F.col("missing_count") > 0)
    )


def _scored_catalog(catalog: DataFrame, shares: dict[str, int]) -> DataFrame:
    model = fit_cost_model(catalog, shares)
    complete = catalog.where(
        F.greatest(*[F.col(c).isNull().cast("int") for c in COMPONENTS]) == 0
    ).select("company", "price", *COMPONENTS)
    return estimate_price(complete, model)


def estimator_error_by_company(catalog: DataFrame, shares: dict[str, int]) -> DataFrame:
    """How well the cost model reproduces catalog prices, per company."""
    scored = _scored_catalog(catalog, shares)
    error = F.col("estimated_price") - F.col("price")
    return scored.groupBy("company").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        F.avg(F.when(F.col("price") > 0, F.abs(error) / F.col("price"))).alias("mean_abs_pct_error"),
    )


_SCORED_SQL = f"""
WITH cc AS ({COMPONENT_COSTS_SQL}), oh AS ({OVERHEAD_COST_SQL}),
     q AS (SELECT * FROM listings WHERE inches IS NOT NULL AND screen_resolution IS NOT NULL AND cpu IS NOT NULL
           AND ram IS NOT NULL AND memory IS NOT NULL AND gpu IS NOT NULL AND os IS NOT NULL),
     e AS (SELECT q.company, q.price, {_SUM_SQL} AS estimate FROM q{_LOOKUP_SQL})
"""

ESTIMATOR_ERROR_BY_COMPANY_SQL = _SCORED_SQL + """
SELECT company, COUNT(*) AS scored_rows, AVG(estimate - price) AS mean_error,
       AVG(ABS(estimate - price)) AS mean_abs_error,
       AVG(CASE WHEN price > 0 THEN ABS(estimate - price) / price END) AS mean_abs_pct_error
FROM e GROUP BY company
"""


def brand_price_premium(catalog: DataFrame, shares: dict[str, int]) -> DataFrame:
    """How far each brand's mean price sits above the cost model's mean estimate."""
    scored = _scored_catalog(catalog, shares)
    stats = scored.groupBy("company").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.sum("price").alias("_price_sum"),
        F.avg("estimated_price").alias("mean_estimate"),
    )
    return stats.select(
        "company",
        "scored_rows",
        (F.col("_price_sum").cast("double") / F.col("scored_rows")).alias("mean_price"),
        "mean_estimate",
    ).withColumn("premium", F.col("mean_price") / F.col("mean_estimate") - F.lit(1.0))


BRAND_PRICE_PREMIUM_SQL = _SCORED_SQL + """
SELECT company, COUNT(*) AS scored_rows, CAST(SUM(price) AS DOUBLE) / COUNT(*) AS mean_price,
       AVG(estimate) AS mean_estimate,
       (CAST(SUM(price) AS DOUBLE) / COUNT(*)) / AVG(estimate) - 1 AS premium
FROM e GROUP BY company
"""
