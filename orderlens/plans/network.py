"""Store network and market expansion: store counts, city and state
pivots, city ranks, metro share, the census join through district keys,
opportunity and white-space scores, density and the composite expansion
priority with its per-company top ten.

The store and census tables are small next to orders, but the plans still
follow the large-data shape: conditional counts instead of a pivot with
value discovery, long form (one row per city × company) instead of per-
company loops, and windows only over aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.numeric import dec, half_even, half_up, pct_of
from orderlens.functions.text import trim_blanks
from orderlens.operators.lookup import replace_from_lookup
from orderlens.operators.scoring import min_max
from orderlens.operators.shares import share_pct, top_n
from orderlens.plans.census import census_from
from orderlens.plans.measures import rows
from orderlens.plans.orders import orders_from
from orderlens.plans.stores import stores_from
from orderlens.sources.tables import read_table

# Brands and their column names in wide tables.
COMPANY_COLUMNS = (("Zipcart", "zipcart"), ("Dashly Mart", "dashly_mart"),
                   ("Quikbee", "quikbee"))

MIN_CITY_STORES = 3           # a company needs this many stores to rank a city
DENSITY_MIN_HOUSEHOLDS = 200_000
PRIORITY_MIN_HOUSEHOLDS = 50_000

# Expansion priority weights.
PRIORITY_WEIGHTS = {"opportunity": 0.40, "coverage": 0.30,
                    "whitespace": 0.20, "competitive": 0.10}

def known_city() -> Column:
    return F.col("city") != "Unknown"
JOIN_KEY_COLUMNS = ("city", "state_code", "district_code")


def store_counts(stores: DataFrame) -> DataFrame:
    """Stores and distinct cities covered per company."""
    return stores.where(known_city()).groupBy("company").agg(
        rows().alias("total_stores"),
        F.count_distinct("city").alias("cities_covered"))


def _company_counts() -> list[Column]:
    return [F.count_if(F.col("company") == name).alias(col)
            for name, col in COMPANY_COLUMNS]


def _total(cols=COMPANY_COLUMNS) -> Column:
    total = None
    for _, col in cols:
        total = F.col(col) if total is None else total + F.col(col)
    return total


def city_store_pivot(stores: DataFrame) -> DataFrame:
    """Store counts per city, one column per company and a total."""
    return stores.where(known_city()).groupBy("city").agg(*_company_counts()) \
        .withColumn("total_stores", _total())


def city_store_rank(stores: DataFrame) -> DataFrame:
    """Rank each company's cities (>= 3 of its stores) by store count."""
    counts = stores.where(known_city()).groupBy("company", "city") \
        .agg(rows().alias("stores")) \
        .where(F.col("stores") >= MIN_CITY_STORES)
    return counts.withColumn("city_rank", F.rank().over(
        Window.partitionBy("company").orderBy(F.col("stores").desc())))


def state_coverage(stores: DataFrame) -> DataFrame:
    """Store counts per state by company, with cities covered."""
    good = F.col("state").isNotNull() & ~F.col("state").isin("", "Unknown")
    return stores.where(good).groupBy("state").agg(
        *_company_counts(), rows().alias("total_stores"),
        F.count_distinct("city").alias("cities_covered"))


def leading_metro(stores: DataFrame) -> Column:
    """The known city with most stores (ties: alphabetically first), as a
    scalar subquery."""
    top = stores.where(known_city()).groupBy("city").agg(rows().alias("n")) \
        .orderBy(F.col("n").desc(), F.col("city").asc()).limit(1)
    return top.select("city").scalar()


def metro_share(stores: DataFrame,
                metro_cities: list[str] | None = None) -> DataFrame:
    """Each company's share of the stores in the metro area (the listed
    cities, by default the city with most stores)."""
    in_metro = F.col("city").isin(*metro_cities) if metro_cities \
        else F.col("city") == leading_metro(stores)
    return stores.where(in_metro).groupBy("company") \
        .agg(rows().alias("metro_stores")) \
        .withColumn("metro_share_pct", share_pct("metro_stores"))


def district_key(density: DataFrame, overrides: DataFrame) -> DataFrame:
    """district_key = upper-cased trimmed city, or its override."""
    return replace_from_lookup(density, F.upper(trim_blanks(F.col("city"))),
                               "district_key", overrides, "city_key",
                               "district_key")


def census_density_join(density: DataFrame, census: DataFrame,
                        overrides: DataFrame) -> DataFrame:
    """Density rows with the matching census district figures. A name that
    occurs in several states matches each of them (one row per match);
    an unmatched city keeps one row with null census columns."""
    keyed = district_key(density, overrides)
    right = census.select(
        F.upper(trim_blanks(F.col("district_name"))).alias("__ckey"),
        "state_code", "district_code", "urban_population", "households",
        "literacy_rate", "avg_household_size")
    joined = keyed.join(right, keyed["district_key"] == right["__ckey"], "left")
    return joined.select(
        "city", *[c for _, c in COMPANY_COLUMNS], "total_stores",
        "district_key", "state_code", "district_code", "urban_population",
        "households", "literacy_rate", "avg_household_size")


def district_match_report(joined: DataFrame) -> DataFrame:
    """Per density city: its district key and how many census rows it met."""
    return joined.groupBy("city", "district_key").agg(
        F.count("state_code").alias("matches")) \
        .withColumn("matched", F.when(F.col("matches") > 0, 1).otherwise(0)) \
        .select("city", "district_key", "matched", "matches")


def _score(households: Column, literacy: Column, stores: Column) -> Column:
    """households × literacy% / 100 / (stores + 1), whole number (half to
    even); 0 when households or literacy is unknown."""
    raw = dec(households, 20, 0) * literacy / 100 / dec(stores + 1, 20, 0)
    return F.coalesce(F.bround(raw, 0).cast("long"), F.lit(0).cast("long"))


def _long(joined: DataFrame) -> DataFrame:
    """One row per joined row and company with that company's store count
    and the largest count of the three."""
    cells = F.array(*[F.struct(F.lit(name).alias("company"),
                               F.col(col).alias("stores"))
                      for name, col in COMPANY_COLUMNS])
    leader = F.greatest(*[F.col(c) for _, c in COMPANY_COLUMNS])
    return joined.withColumn("__leader", leader) \
        .select("*", F.inline(cells))


def opportunity_by_company(joined: DataFrame) -> DataFrame:
    """Literate households per existing store (+1), per row and company."""
    return _long(joined).select(
        *JOIN_KEY_COLUMNS, "company", "stores",
        _score(F.col("households"), F.col("literacy_rate"), F.col("stores"))
        .alias("opportunity_score"))


def total_market_opportunity(joined: DataFrame) -> DataFrame:
    """Opportunity against all companies' stores, and literate population."""
    pop_lit = F.bround(dec(F.col("urban_population"), 20, 0)
                       * F.col("literacy_rate") / 100, 0).cast("long")
    return joined.select(
        *JOIN_KEY_COLUMNS, "total_stores",
        _score(F.col("households"), F.col("literacy_rate"),
               F.col("total_stores")).alias("opportunity_score"),
        pop_lit.alias("population_literacy"))


def whitespace_cities(joined: DataFrame) -> DataFrame:
    """Absent flags per company, all-absent, and companies present."""
    absent = {f"{c}_absent": F.when(F.col(c) == 0, 1).otherwise(0)
              for _, c in COMPANY_COLUMNS}
    present = None
    for _, c in COMPANY_COLUMNS:
        term = F.when(F.col(c) > 0, 1).otherwise(0)
        present = term if present is None else present + term
    all_absent = F.when(present == 0, 1).otherwise(0)
    return joined.select(*JOIN_KEY_COLUMNS,
                         *[v.alias(k) for k, v in absent.items()],
                         all_absent.alias("all_absent"),
                         present.alias("companies_present"))


def metro_density(joined: DataFrame,
                  min_households: int = DENSITY_MIN_HOUSEHOLDS) -> DataFrame:
    """Stores per million households per company in large districts."""
    big = joined.where(F.col("households") > min_households)
    per_m = {f"{c}_per_million_hh": half_even(
        dec(F.col(c), 20, 0) * 1_000_000 / dec(F.col("households"), 20, 0), 1)
        for _, c in COMPANY_COLUMNS}
    return big.select(*JOIN_KEY_COLUMNS, "households",
                      *[v.alias(k) for k, v in per_m.items()])


def market_recommendations_top10(joined: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cities with the largest literate urban population."""
    tm = total_market_opportunity(joined) \
        .where(F.col("population_literacy").isNotNull())
    ranked = top_n(tm, [], [F.col("population_literacy").desc(),
                            *[F.col(c).asc() for c in JOIN_KEY_COLUMNS]], n)
    return ranked.select("rank", *JOIN_KEY_COLUMNS, "total_stores",
                         "opportunity_score", "population_literacy")


def expansion_priority(joined: DataFrame,
                       min_households: int = PRIORITY_MIN_HOUSEHOLDS
                       ) -> DataFrame:
    """Composite priority per company and large district from opportunity,
    coverage, white space and gap to the leader (each min-max scaled over
    the company's districts), 4 decimals half to even."""
    long = _long(joined.where(F.col("households") > min_households))
    opp = _score(F.col("households"), F.col("literacy_rate"), F.col("stores"))
    per_m = F.col("stores").cast("double") / (
        F.col("households").cast("double") / 1e6)
    gap = F.greatest(F.col("__leader") - F.col("stores"), F.lit(0))
    scored = long.withColumns({
        "__opp": opp.cast("double"), "__per_m": per_m,
        "__gap": gap.cast("double")})
    by = ["company"]
    sig = scored.withColumns({
        "sig_opportunity": min_max(F.col("__opp"), by),
        "sig_coverage": 1 - min_max(F.col("__per_m"), by),
        "sig_whitespace": F.when(F.col("stores") == 0, 1.0).otherwise(0.0),
        "sig_competitive": min_max(F.col("__gap"), by),
    })
    w = PRIORITY_WEIGHTS
    prio = (w["opportunity"] * F.col("sig_opportunity")
            + w["coverage"] * F.col("sig_coverage")
            + w["whitespace"] * F.col("sig_whitespace")
            + w["competitive"] * F.col("sig_competitive"))
    return sig.select("company", *JOIN_KEY_COLUMNS, "households", "stores",
                      "sig_opportunity", "sig_coverage", "sig_whitespace",
                      "sig_competitive",
                      F.bround(prio, 4).alias("expansion_priority"))


def expansion_top10(priority: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-priority districts per company, ranked 1..n."""
    ranked = top_n(priority, ["company"],
                   [F.col("expansion_priority").desc(),
                    *[F.col(c).asc() for c in JOIN_KEY_COLUMNS]], n)
    return ranked.select("company", "rank", *JOIN_KEY_COLUMNS, "households",
                         "stores", "expansion_priority")


def city_demand_supply(orders: DataFrame, stores: DataFrame, census: DataFrame,
                       overrides: DataFrame) -> DataFrame:
    """Each company's orders in a city beside its stores there and the city's people.

    Both sides are counted per city first, so only their small results meet.
    """
    key = F.upper(trim_blanks(F.col("city"))).alias("city_key")
    demand = orders.groupBy("company", key).agg(
        rows().alias("orders"), F.sum("order_value").cast("double").alias("revenue"))
    supply = stores.groupBy("company", key).agg(rows().alias("stores"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    cities = demand.unionByName(supply, allowMissingColumns=True) \
        .where("city_key <> 'UNKNOWN'").groupBy("company", "city_key").agg(
            total("orders"), total("revenue"), total("stores"))
    people = census.groupBy(F.upper(trim_blanks(F.col("district_name"))).alias("district")) \
        .agg(F.max("urban_population").alias("urban_population"))
    keyed = replace_from_lookup(cities, F.col("city_key"), "district_key", overrides,
                                "city_key", "district_key")
    return keyed.join(people, F.col("district_key") == F.col("district"), "left").select(
        "company", "city_key", "orders", "revenue", "stores",
        (F.col("orders") / F.nullif("stores", F.lit(0))).alias("orders_per_store"),
        "urban_population",
        (F.col("stores") / (F.nullif("urban_population", F.lit(0)) / 1_000_000))
        .alias("stores_per_million_people"))


# ---- (spark, base) entry points --------------------------------------------

def density_census_from(spark: SparkSession, base: str) -> DataFrame:
    """Density joined to the census, from the raw tables under ``base``."""
    return census_density_join(city_store_pivot(stores_from(spark, base)),
                               census_from(spark, base),
                               read_table(spark, base, "district_override"))


def store_counts_from(spark: SparkSession, base: str) -> DataFrame:
    return store_counts(stores_from(spark, base))


def city_store_pivot_from(spark: SparkSession, base: str) -> DataFrame:
    return city_store_pivot(stores_from(spark, base))


def city_store_rank_from(spark: SparkSession, base: str) -> DataFrame:
    return city_store_rank(stores_from(spark, base))


def state_coverage_from(spark: SparkSession, base: str) -> DataFrame:
    return state_coverage(stores_from(spark, base))


def metro_share_from(spark: SparkSession, base: str) -> DataFrame:
    return metro_share(stores_from(spark, base))


def census_density_join_from(spark: SparkSession, base: str) -> DataFrame:
    return density_census_from(spark, base)


def district_match_report_from(spark: SparkSession, base: str) -> DataFrame:
    return district_match_report(density_census_from(spark, base))


def opportunity_by_company_from(spark: SparkSession, base: str) -> DataFrame:
    return opportunity_by_company(density_census_from(spark, base))


def total_market_opportunity_from(spark: SparkSession, base: str) -> DataFrame:
    return total_market_opportunity(density_census_from(spark, base))


def whitespace_cities_from(spark: SparkSession, base: str) -> DataFrame:
    return whitespace_cities(density_census_from(spark, base))


def metro_density_from(spark: SparkSession, base: str) -> DataFrame:
    return metro_density(density_census_from(spark, base))


def market_recommendations_top10_from(spark: SparkSession,
                                      base: str) -> DataFrame:
    return market_recommendations_top10(density_census_from(spark, base))


def expansion_priority_from(spark: SparkSession, base: str) -> DataFrame:
    return expansion_priority(density_census_from(spark, base))


def expansion_top10_from(spark: SparkSession, base: str) -> DataFrame:
    return expansion_top10(expansion_priority(density_census_from(spark, base)))


def city_demand_supply_from(spark: SparkSession, base: str) -> DataFrame:
    return city_demand_supply(orders_from(spark, base), stores_from(spark, base),
                              census_from(spark, base),
                              read_table(spark, base, "district_override"))
