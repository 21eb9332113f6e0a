"""Wine cellar jobs over the wide ``wine_production`` and ``wine_sales`` sheets.

The wide sheets repeat wine, producer and client attributes on every row and do not
enforce their intended keys. :func:`normalized` splits them into six tables
(wines, producers, production, clients, orders, places) exactly as stored; every
question below is answered over those tables with semi, anti and counting joins.

Client ``nb = 1`` is a wholesale buyer holding about a tenth of all sales rows. The
joins here are on ``nv`` or ``nb`` against de-duplicated tables, so the hot client
contributes one row per distinct order, and adaptive execution splits skewed
partitions of the remaining sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import relational as rel
from quarry.operators.aggregates import entity_rating
from quarry.operators import tables as tb
from quarry.operators.dependencies import fd_violations
from quarry.functions.text import strip_ws
from quarry.session import job_dir, run_dir
from quarry.sources import read_table

SALES_SCHEMA = T.StructType([
    T.StructField("nv", T.LongType()), T.StructField("cru", T.StringType()),
    T.StructField("degre", T.DoubleType()), T.StructField("mill", T.IntegerType()),
    T.StructField("dates", T.StringType()), T.StructField("lieu", T.StringType()),
    T.StructField("qte", T.IntegerType()), T.StructField("nb", T.LongType()),
    T.StructField("nom", T.StringType()), T.StructField("prenom", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("region", T.StringType()),
])
PRODUCTION_SCHEMA = T.StructType([
    T.StructField("nv", T.LongType()), T.StructField("cru", T.StringType()),
    T.StructField("degre", T.DoubleType()), T.StructField("mill", T.IntegerType()),
    T.StructField("qte", T.IntegerType()), T.StructField("np", T.LongType()),
    T.StructField("nom", T.StringType()), T.StructField("prenom", T.StringType()),
    T.StructField("region", T.StringType()),
])

# Query parameters used by the registered jobs.
VINTAGE = 1980
CLIENT_NB = 1
VINEYARDS = ("Clos Angar", "Anmonma")
SALES_YEAR = "1983"
GOOD_TYPES = ("gros", "moyen")
BIG_BUYER_BOTTLES = 100

# The intended dependencies of the wide sheets.
SALES_FDS = [(["nv"], ["cru", "degre", "mill"]), (["nb"], ["nom", "prenom", "type"]),
             (["lieu"], ["region"])]
PRODUCTION_FDS = [(["nv"], ["cru", "degre", "mill"]), (["np"], ["nom", "prenom", "region"])]


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wine_sales", SALES_SCHEMA)


def production(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wine_production", PRODUCTION_SCHEMA)


# --- the six normalised tables -------------------------------------------------------

def wines(prod: DataFrame) -> DataFrame:
    return tb.extract_dimension(prod, "nv", ["cru", "degre", "mill"])


def producers(prod: DataFrame) -> DataFrame:
    return tb.extract_dimension(prod, "np", ["nom", "prenom", "region"])


def production_rows(prod: DataFrame) -> DataFrame:
    return tb.extract_fact(prod, ["np", "nv"], ["qte"])


def clients(sale: DataFrame) -> DataFrame:
    return tb.extract_dimension(sale, "nb", ["nom", "prenom", "type"])


def orders(sale: DataFrame) -> DataFrame:
    return tb.extract_fact(sale, ["nb", "nv"], ["dates", "qte", "lieu"], distinct=True)


def places(sale: DataFrame) -> DataFrame:
    return sale.dropna(subset=["nb", "nv"]).select("lieu", "region").distinct()


def normalized(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six tables, lazily derived from the wide sheets."""
    prod, sale = production(spark, data_dir), sales(spark, data_dir)
    return {"wines": wines(prod), "producers": producers(prod), "production": production_rows(prod),
            "clients": clients(sale), "orders": orders(sale), "places": places(sale)}


NORMALIZE_WINE_TABLES_SQL = """
SELECT 'wines' AS table_name, count(*)::BIGINT AS rows FROM (SELECT DISTINCT nv, cru, degre, mill FROM wine_production WHERE nv IS NOT NULL)
UNION ALL SELECT 'producers', count(*) FROM (SELECT DISTINCT np, nom, prenom, region FROM wine_production WHERE np IS NOT NULL)
UNION ALL SELECT 'production', count(*) FROM wine_production WHERE np IS NOT NULL AND nv IS NOT NULL
UNION ALL SELECT 'clients', count(*) FROM (SELECT DISTINCT nb, nom, prenom, type FROM wine_sales WHERE nb IS NOT NULL)
UNION ALL SELECT 'orders', count(*) FROM (SELECT DISTINCT nb, nv, dates, qte, lieu FROM wine_sales WHERE nb IS NOT NULL AND nv IS NOT NULL)
UNION ALL SELECT 'places', count(*) FROM (SELECT DISTINCT lieu, region FROM wine_sales WHERE nb IS NOT NULL AND nv IS NOT NULL)
"""


def normalize_wine_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Write the six normalised tables (replacing earlier versions) and report row counts.

    Both sheets are read with explicit schemas. Before splitting, the left-side values
    that break the intended dependencies are written as a report next to the tables,
    since each such value becomes several rows of a dimension table.
    """
    target = out_dir or job_dir(spark, "wine_tables")
    prod, sale = production(spark, data_dir), sales(spark, data_dir)
    violations = fd_violations(prod, PRODUCTION_FDS).unionByName(fd_violations(sale, SALES_FDS))
    violations.write.mode("overwrite").parquet(f"{target}/_fd_violations")
    counts = []
    for name, df in normalized(spark, data_dir).items():
        path = f"{target}/{name}"
        df.write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    return rel.union_batches(counts)


# --- simple lists ------------------------------------------------------------------

CLIENT_TYPES_SQL = "SELECT DISTINCT type FROM wine_sales WHERE nb IS NOT NULL"


def client_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct client types (NULL is one value) among clients of the sales sheet."""
    return sales(spark, data_dir).where(F.col("nb").isNotNull()).select("type").distinct()


WINES_OF_VINTAGE_SQL = f"""
SELECT DISTINCT nv, cru, mill, degre FROM wine_production WHERE nv IS NOT NULL AND mill = {VINTAGE}
"""


def wines_of_vintage(spark: SparkSession, data_dir: str, vintage: int = VINTAGE) -> DataFrame:
    """Wines of one vintage; a wine whose rows disagree gives one row per variant."""
    return (wines(production(spark, data_dir)).where(F.col("mill") == vintage)
            .select("nv", "cru", "mill", "degre"))


CLIENT_WINES_OF_VINTAGE_SQL = f"""
SELECT DISTINCT nv, cru, mill, degre FROM wine_production
WHERE mill = {VINTAGE} AND nv IN (SELECT nv FROM wine_sales WHERE nb = {CLIENT_NB})
"""


def client_wines_of_vintage(spark: SparkSession, data_dir: str, nb: int = CLIENT_NB,
                            vintage: int = VINTAGE) -> DataFrame:
    """Wines of one vintage bought by one client, attributes taken from production."""
    bought = sales(spark, data_dir).where(F.col("nb") == nb)
    wine = production(spark, data_dir).where(F.col("mill") == vintage).select("nv", "cru", "mill", "degre")
    return rel.entities_with_any(wine, bought, "nv").distinct()


# --- production questions ----------------------------------------------------------

def _production_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production rows with each row's cru and producer region looked up through nv and np."""
    prod = production(spark, data_dir)
    return rel.star_join(production_rows(prod).select("np", "nv"),
                         [(wines(prod).select("nv", "cru"), "nv"),
                          (producers(prod).select("np", "region"), "np")])


REGIONS_PRODUCING_EITHER_SQL = f"""
WITH p AS (SELECT np, nv FROM wine_production WHERE np IS NOT NULL AND nv IS NOT NULL),
w AS (SELECT DISTINCT nv, cru FROM wine_production WHERE nv IS NOT NULL),
r AS (SELECT DISTINCT np, region FROM wine_production WHERE np IS NOT NULL)
SELECT DISTINCT w.cru, r.region FROM p JOIN w USING (nv) JOIN r USING (np)
WHERE w.cru IN ('{VINEYARDS[0]}', '{VINEYARDS[1]}')
"""


def regions_producing_either(spark: SparkSession, data_dir: str,
                             vineyards: tuple[str, str] = VINEYARDS) -> DataFrame:
    """(cru, region) pairs of producers of either vineyard; NULL region is kept."""
    links = _production_links(spark, data_dir)
    return links.where(F.col("cru").isin(*vineyards)).select("cru", "region").distinct()


REGIONS_PRODUCING_BOTH_SQL = f"""
WITH p AS (SELECT np, nv FROM wine_production WHERE np IS NOT NULL AND nv IS NOT NULL),
w AS (SELECT DISTINCT nv, cru FROM wine_production WHERE nv IS NOT NULL),
r AS (SELECT DISTINCT np, region FROM wine_production WHERE np IS NOT NULL),
l AS (SELECT w.cru, r.region FROM p JOIN w USING (nv) JOIN r USING (np))
SELECT region FROM l WHERE cru = '{VINEYARDS[0]}' AND region IS NOT NULL
INTERSECT SELECT region FROM l WHERE cru = '{VINEYARDS[1]}'
"""


def regions_producing_both(spark: SparkSession, data_dir: str,
                           vineyards: tuple[str, str] = VINEYARDS) -> DataFrame:
    """Regions with producers of the first vineyard and producers of the second."""
    links = _production_links(spark, data_dir).where(F.col("region").isNotNull())
    return rel.keys_in_both(links, "region", F.col("cru") == vineyards[0],
                            F.col("cru") == vineyards[1])


WINES_WITH_MANY_PRODUCERS_SQL = """
SELECT nv, count(*)::BIGINT AS producers FROM wine_production
WHERE np IS NOT NULL AND nv IS NOT NULL GROUP BY nv HAVING count(*) > 3
"""


def wines_with_many_producers(spark: SparkSession, data_dir: str, more_than: int = 3) -> DataFrame:
    """Wines with more than ``more_than`` production records (records, not distinct producers)."""
    return (production_rows(production(spark, data_dir)).groupBy("nv")
            .agg(F.count(F.lit(1)).alias("producers")).where(F.col("producers") > more_than))


PRODUCERS_WITHOUT_PRODUCTION_SQL = """
SELECT DISTINCT np, nom, prenom FROM wine_production WHERE np IS NOT NULL
AND np NOT IN (SELECT np FROM wine_production WHERE nv IS NOT NULL AND np IS NOT NULL)
"""


def producers_without_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producers (one row per name spelling) that produce no wine."""
    prod = production(spark, data_dir)
    people = prod.where(F.col("np").isNotNull()).select("np", "nom", "prenom").distinct()
    return rel.find_orphans(people, prod.where(F.col("nv").isNotNull()), "np")


# --- sales questions ---------------------------------------------------------------

def _client_names(sale: DataFrame) -> DataFrame:
    return sale.where(F.col("nb").isNotNull()).select("nb", "nom", "prenom").distinct()


def _vintage_purchases(spark: SparkSession, data_dir: str, vintage: int) -> DataFrame:
    """Sales rows whose wine has a production row of the vintage (each row kept once)."""
    of_vintage = production(spark, data_dir).where(F.col("mill") == vintage)
    return rel.entities_with_any(sales(spark, data_dir).where(F.col("nb").isNotNull()), of_vintage, "nv")


_CLIENTS_CTE = "c AS (SELECT DISTINCT nb, nom, prenom FROM wine_sales WHERE nb IS NOT NULL)"
_BOUGHT_CTE = (f"b AS (SELECT nb FROM wine_sales WHERE nv IN "
               f"(SELECT nv FROM wine_production WHERE mill = {VINTAGE}))")

CLIENTS_ANY_VINTAGE_SQL = f"WITH {_CLIENTS_CTE}, {_BOUGHT_CTE} SELECT * FROM c WHERE nb IN (SELECT nb FROM b)"
CLIENTS_NO_VINTAGE_SQL = (f"WITH {_CLIENTS_CTE}, {_BOUGHT_CTE} SELECT * FROM c "
                          "WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.nb = c.nb)")


def clients_any_vintage(spark: SparkSession, data_dir: str, vintage: int = VINTAGE) -> DataFrame:
    """Clients who bought at least one wine of the vintage (vintage taken from production)."""
    return rel.entities_with_any(_client_names(sales(spark, data_dir)),
                                 _vintage_purchases(spark, data_dir, vintage), "nb")


def clients_no_vintage(spark: SparkSession, data_dir: str, vintage: int = VINTAGE) -> DataFrame:
    """Clients who bought no wine of the vintage, including clients who bought nothing."""
    return rel.entities_with_none(_client_names(sales(spark, data_dir)),
                                  _vintage_purchases(spark, data_dir, vintage), "nb")


CLIENTS_ONLY_VINTAGE_SQL = f"""
WITH {_CLIENTS_CTE},
m AS (SELECT DISTINCT nv, mill FROM wine_production WHERE nv IS NOT NULL),
p AS (SELECT s.nb, m.mill FROM wine_sales s JOIN m USING (nv) WHERE s.nb IS NOT NULL),
q AS (SELECT nb FROM p GROUP BY nb
      HAVING count(*) FILTER (WHERE mill = {VINTAGE}) > 0 AND count(*) FILTER (WHERE mill <> {VINTAGE}) = 0)
SELECT * FROM c WHERE nb IN (SELECT nb FROM q)
"""


def clients_only_vintage(spark: SparkSession, data_dir: str, vintage: int = VINTAGE) -> DataFrame:
    """Clients who bought the vintage and no other known vintage.

    Purchases of unknown wines or wines with no vintage neither qualify nor disqualify.
    """
    sale = sales(spark, data_dir)
    vintages = production(spark, data_dir).where(F.col("nv").isNotNull()).select("nv", "mill").distinct()
    purchases = sale.dropna(subset=["nb", "nv"]).select("nb", "nv").join(vintages, ["nv"])
    return rel.entities_with_only(_client_names(sale), purchases, "nb", F.col("mill") == vintage)


CLIENTS_ALL_VINTAGE_SQL = f"""
WITH {_CLIENTS_CTE},
req AS (SELECT DISTINCT nv FROM wine_production WHERE nv IS NOT NULL AND mill = {VINTAGE})
SELECT * FROM c WHERE NOT EXISTS (
  SELECT 1 FROM req WHERE NOT EXISTS (
    SELECT 1 FROM wine_sales s WHERE s.nb = c.nb AND s.nv = req.nv))
"""


def clients_all_vintage(spark: SparkSession, data_dir: str, vintage: int = VINTAGE) -> DataFrame:
    """Clients who bought every wine of the vintage (relational division)."""
    sale = sales(spark, data_dir)
    required = production(spark, data_dir).where(F.col("mill") == vintage).select("nv")
    return rel.relational_division(_client_names(sale), sale.select("nb", "nv"), required, "nb", "nv")


_ORDERS_CTE = ("o AS (SELECT DISTINCT nb, nv, dates, qte, lieu FROM wine_sales "
               "WHERE nb IS NOT NULL AND nv IS NOT NULL)")

BOTTLES_BY_CRU_VINTAGE_SQL = f"""
WITH {_ORDERS_CTE}, w AS (SELECT DISTINCT nv, cru, degre, mill FROM wine_production WHERE nv IS NOT NULL)
SELECT cru, mill, sum(qte)::BIGINT AS bottles FROM o JOIN w USING (nv) GROUP BY cru, mill
"""


def bottles_by_cru_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottles bought per (cru, vintage) over de-duplicated orders joined to the wines."""
    joined = orders(sales(spark, data_dir)).join(wines(production(spark, data_dir)), ["nv"])
    return joined.groupBy("cru", "mill").agg(F.sum("qte").cast("bigint").alias("bottles"))


BOTTLES_BY_PLACE_CRU_YEAR_SQL = f"""
WITH {_ORDERS_CTE}, w AS (SELECT DISTINCT nv, cru FROM wine_production)
SELECT lieu, cru, sum(qte)::BIGINT AS bottles FROM o JOIN w USING (nv)
WHERE starts_with(dates, '{SALES_YEAR}') GROUP BY lieu, cru
"""


def bottles_by_place_cru_year(spark: SparkSession, data_dir: str, year: str = SALES_YEAR) -> DataFrame:
    """Bottles bought in one year (dates text starting with the year) per place and cru."""
    in_year = orders(sales(spark, data_dir)).where(F.col("dates").startswith(year))
    crus = production(spark, data_dir).select("nv", "cru").distinct()
    return (in_year.join(crus, ["nv"]).groupBy("lieu", "cru")
            .agg(F.sum("qte").cast("bigint").alias("bottles")))


ORDER_DETAILS_SQL = f"""
WITH {_ORDERS_CTE},
w AS (SELECT DISTINCT nv, cru, degre, mill FROM wine_production WHERE nv IS NOT NULL),
c AS (SELECT DISTINCT nb, nom, prenom, type FROM wine_sales WHERE nb IS NOT NULL)
SELECT nb, nom, prenom, type, nv, cru, mill, degre, dates, qte, lieu
FROM o JOIN w USING (nv) JOIN c USING (nb)
"""


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star join of the de-duplicated orders to wine and client attributes."""
    prod, sale = production(spark, data_dir), sales(spark, data_dir)
    joined = rel.star_join(orders(sale), [(wines(prod), "nv"), (clients(sale), "nb")])
    return joined.select("nb", "nom", "prenom", "type", "nv", "cru", "mill", "degre", "dates", "qte", "lieu")


# --- views and the re-tiering update ------------------------------------------------

def register_client_views(spark: SparkSession, data_dir: str, prefix: str = "cellar") -> dict[str, str]:
    """Register the base views ``<prefix>_clients`` / ``<prefix>_orders`` and the live views.

    The live views are SQL text over the base names, so repointing a base view to a new
    table version changes what they show.
    """
    sale = sales(spark, data_dir)
    clients(sale).createOrReplaceTempView(f"{prefix}_clients")
    orders(sale).createOrReplaceTempView(f"{prefix}_orders")
    return _live_views(spark, prefix)


def _live_views(spark: SparkSession, prefix: str) -> dict[str, str]:
    good = ", ".join(f"'{t}'" for t in GOOD_TYPES)
    names = {"good": f"{prefix}_good_clients", "idle": f"{prefix}_idle_clients",
             "buying": f"{prefix}_buying_clients"}
    tb.create_view(spark, names["good"], f"SELECT * FROM {prefix}_clients WHERE type IN ({good})")
    tb.create_view(spark, names["idle"], f"SELECT * FROM {prefix}_clients c LEFT ANTI JOIN "
                                         f"(SELECT DISTINCT nb FROM {prefix}_orders) o ON c.nb = o.nb")
    tb.create_view(spark, names["buying"], f"SELECT * FROM {prefix}_clients c LEFT SEMI JOIN "
                                           f"(SELECT DISTINCT nb FROM {prefix}_orders) o ON c.nb = o.nb")
    return names


_FULL_CLIENTS_CTE = "c AS (SELECT DISTINCT nb, nom, prenom, type FROM wine_sales WHERE nb IS NOT NULL)"
GOOD_CLIENTS_VIEW_SQL = f"WITH {_FULL_CLIENTS_CTE} SELECT * FROM c WHERE type IN ('gros', 'moyen')"
IDLE_CLIENTS_VIEW_SQL = (f"WITH {_FULL_CLIENTS_CTE} SELECT * FROM c WHERE nb NOT IN "
                         "(SELECT nb FROM wine_sales WHERE nb IS NOT NULL AND nv IS NOT NULL)")
BUYING_CLIENTS_VIEW_SQL = (f"WITH {_FULL_CLIENTS_CTE} SELECT * FROM c WHERE nb IN "
                           "(SELECT nb FROM wine_sales WHERE nb IS NOT NULL AND nv IS NOT NULL)")


def good_clients_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live view of big and medium buyers."""
    return spark.table(register_client_views(spark, data_dir)["good"])


def idle_clients_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live view of clients who never bought a wine."""
    return spark.table(register_client_views(spark, data_dir)["idle"])


def buying_clients_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live view of clients who bought at least one wine (the complement of the idle ones)."""
    return spark.table(register_client_views(spark, data_dir)["buying"])


RETIER_CLIENTS_SQL = f"""
WITH {_FULL_CLIENTS_CTE}, {_ORDERS_CTE},
big AS (SELECT nb FROM o GROUP BY nb HAVING sum(qte) > {BIG_BUYER_BOTTLES}),
c2 AS (SELECT nb, nom, prenom, CASE WHEN nb IN (SELECT nb FROM big) THEN 'gros' ELSE type END AS type FROM c),
before AS (SELECT * FROM c WHERE type IN ('gros', 'moyen')),
after AS (SELECT * FROM c2 WHERE type IN ('gros', 'moyen'))
SELECT *, 'added' AS change FROM (SELECT * FROM after EXCEPT ALL SELECT * FROM before)
UNION ALL SELECT *, 'removed' AS change FROM (SELECT * FROM before EXCEPT ALL SELECT * FROM after)
"""

# A client row appended to the frozen idle copy to show that copies and views diverge.
NEW_IDLE_CLIENT = (-1, "Nouveau", "Client", "petit")


def retier_clients(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Freeze the good-clients view, promote big buyers in a new clients version, diff.

    Steps: store the clients as version 1 and point the base view at it; freeze the
    good-clients view as a table; write version 2 in which clients whose de-duplicated
    orders total more than 100 bottles become ``gros``; repoint the base view; the live
    view now differs from the frozen copy and the difference is returned. The idle
    clients are frozen too and one row is appended to that copy, which the live idle
    view does not show.
    """
    base = work_dir or run_dir(spark, "retier_clients")
    prefix = "retier"
    sale = sales(spark, data_dir)
    v1 = f"{base}/clients/v1"
    tb.create_table_as(clients(sale), v1)
    tb.point_view(spark, f"{prefix}_clients", v1)
    tb.create_table_as(orders(sale), f"{base}/orders")
    tb.point_view(spark, f"{prefix}_orders", f"{base}/orders")
    views = _live_views(spark, prefix)

    frozen_good = tb.create_table_as(spark.table(views["good"]), f"{base}/good_clients_frozen")
    frozen_idle_path = f"{base}/idle_clients_frozen"
    tb.create_table_as(spark.table(views["idle"]), frozen_idle_path)
    tb.insert_rows(spark, frozen_idle_path, [NEW_IDLE_CLIENT], spark.table(views["idle"]).schema)

    totals = (spark.table(f"{prefix}_orders").groupBy("nb").agg(F.sum("qte").alias("bottles"))
              .where(F.col("bottles") > BIG_BUYER_BOTTLES))
    v2 = f"{base}/clients/v2"
    tb.create_table_as(tb.update_where_in(spark.table(f"{prefix}_clients"), "nb", totals,
                                          {"type": F.lit("gros")}), v2)
    tb.point_view(spark, f"{prefix}_clients", v2)

    return tb.snapshot_diff(frozen_good, spark.table(views["good"]))


# --- dependency profiling of the sales sheet ----------------------------------------

FD_VIOLATIONS_SALES_SQL = """
SELECT 'nv->cru,degre,mill' AS fd, nv::VARCHAR AS lhs, count(DISTINCT (cru, degre, mill))::BIGINT AS variants
FROM wine_sales GROUP BY nv HAVING count(DISTINCT (cru, degre, mill)) > 1
UNION ALL
SELECT 'nb->nom,prenom,type', nb::VARCHAR, count(DISTINCT (nom, prenom, type))
FROM wine_sales GROUP BY nb HAVING count(DISTINCT (nom, prenom, type)) > 1
UNION ALL
SELECT 'lieu->region', lieu, count(DISTINCT row(region)) FROM wine_sales GROUP BY lieu HAVING count(DISTINCT row(region)) > 1
"""


def fd_violations_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-side values that break the intended dependencies of the sales sheet."""
    return fd_violations(sales(spark, data_dir), SALES_FDS)


FD_VIOLATIONS_PRODUCTION_SQL = """
SELECT 'nv->cru,degre,mill' AS fd, nv::VARCHAR AS lhs, count(DISTINCT (cru, degre, mill))::BIGINT AS variants
FROM wine_production GROUP BY nv HAVING count(DISTINCT (cru, degre, mill)) > 1
UNION ALL
SELECT 'np->nom,prenom,region', np::VARCHAR, count(DISTINCT (nom, prenom, region))
FROM wine_production GROUP BY np HAVING count(DISTINCT (nom, prenom, region)) > 1
"""


def fd_violations_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-side values that break the intended dependencies of the production sheet."""
    return fd_violations(production(spark, data_dir), PRODUCTION_FDS)


CLIENT_BOTTLE_RATING_SQL = f"""
WITH {_FULL_CLIENTS_CTE}, {_ORDERS_CTE},
k AS (SELECT DISTINCT nb FROM c),
t AS (SELECT nb, sum(coalesce(qte, 0))::BIGINT AS bottles, count(*)::BIGINT AS orders FROM o GROUP BY nb)
SELECT k.nb, coalesce(bottles, 0)::BIGINT AS bottles, coalesce(orders, 0)::BIGINT AS orders,
  coalesce(round(bottles::DECIMAL(38, 10) / orders, 2), 0)::DOUBLE AS mean_bottles
FROM k LEFT JOIN t USING (nb)
"""


def client_bottle_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: bottles bought, de-duplicated orders and mean bottles per order, best first.

    Clients without orders rate 0; the mean is rounded half up to 2 places.
    """
    sale = sales(spark, data_dir)
    people = clients(sale).select("nb").distinct()
    return entity_rating(people, orders(sale), "nb", "qte", ("bottles", "orders", "mean_bottles"))


TWO_PLACES = ("Anan", "Ananmi")

KEYS_OF_CLIENTS_IN_TWO_PLACES_SQL = f"""
SELECT nb, count(*) FILTER (WHERE lieu = '{TWO_PLACES[0]}')::BIGINT AS occurrences
FROM wine_sales WHERE nb IS NOT NULL AND nv IS NOT NULL GROUP BY nb
HAVING bool_or(lieu = '{TWO_PLACES[0]}') AND bool_or(lieu = '{TWO_PLACES[1]}')
"""


def keys_of_clients_in_two_places(spark: SparkSession, data_dir: str, places: tuple[str, str] = TWO_PLACES) -> DataFrame:
    """Clients who bought in both places, once each, with their number of purchases in the first."""
    first, second = (F.count_if(F.col("lieu") == place) for place in places)
    bought = sales(spark, data_dir).dropna(subset=["nb", "nv"]).where(F.col("lieu").isin(*places))
    counts = bought.groupBy("nb").agg(first.alias("occurrences"), second.alias("_second"))
    return counts.where("occurrences > 0 and _second > 0").drop("_second")


def prevailing(df: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per ``key``: the most frequent value of each attribute that is not NULL, ties to the smallest.

    One aggregate counts the values of all attributes, so a frequent key costs one row for each
    of its different values.
    """
    counts = df.groupingSets([[key, a] for a in attributes], key, *attributes).agg((-F.count(F.lit(1))).alias("_n"))
    best = [F.min(F.when(F.col(a).isNotNull(), F.struct("_n", a)))[a].alias(a) for a in attributes]
    return counts.where(F.col(key).isNotNull()).groupBy(key).agg(*best)


def sale_date(text: Column) -> Column:
    """A date written as YYYY-MM-DD or DD/MM/YYYY; anything else, or a day that does not exist, is NULL."""
    iso = F.regexp_replace(text, "^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$2-$1")
    return F.when(iso.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), iso.try_cast("date"))


def repair_wine_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The distinct purchases with one spelling per wine, client and place, written as a clean table.

    Texts are trimmed, vineyards and places upper-cased. What describes a wine, a client or a place
    takes its prevailing value, so the intended dependencies hold and joins count nothing twice.
    """
    text = {c: strip_ws(c) for c in ("cru", "dates", "lieu", "nom", "prenom", "type", "region")}
    text |= {c: F.upper(text[c]) for c in ("cru", "lieu")}
    bought = sales(spark, data_dir).dropna(subset=["nb", "nv"]).withColumns(text)
    rows = bought.select("nb", "nv", sale_date(F.col("dates")).alias("purchase_date"), "lieu", "qte").distinct()
    for (key,), attributes in SALES_FDS:
        rows = rows.join(prevailing(bought, key, attributes), [key], "left")
    path = out_dir or job_dir(spark, "wine_purchases")
    rows.select("nb", "nom", "prenom", "type", "nv", "cru", "degre", "mill", "purchase_date", "lieu", "region", "qte"
                ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- checks across the tables ------------------------------------------------------

SALE_COLUMNS = [field.name for field in SALES_SCHEMA]

AUDIT_WINE_SPLIT_SQL = f"""
WITH w AS (SELECT DISTINCT nv, cru, degre, mill FROM wine_production WHERE nv IS NOT NULL),
c AS (SELECT DISTINCT nb, nom, prenom, type FROM wine_sales WHERE nb IS NOT NULL),
s AS (SELECT DISTINCT {", ".join(SALE_COLUMNS)} FROM wine_sales WHERE nb IS NOT NULL AND nv IS NOT NULL),
o AS (SELECT DISTINCT nb, nv, dates, qte, lieu FROM s), p AS (SELECT DISTINCT lieu, region FROM s),
r AS (SELECT {", ".join(("o." if c in ("nv", "nb", "lieu") else "") + c for c in SALE_COLUMNS)}
      FROM o JOIN w ON o.nv = w.nv JOIN c ON o.nb = c.nb JOIN p ON o.lieu IS NOT DISTINCT FROM p.lieu)
SELECT *, 'lost' AS change FROM (SELECT * FROM s EXCEPT SELECT * FROM r)
UNION ALL SELECT *, 'invented' FROM (SELECT * FROM r EXCEPT SELECT * FROM s)
"""


def audit_wine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases that the six normalised tables lose, and those they invent, when joined again.

    No rows mean that the split is free of loss. A wine, client or place whose attributes disagree
    between rows invents one purchase for every combination.
    """
    tables = normalized(spark, data_dir)
    places_of = tables["places"].withColumnRenamed("lieu", "_lieu")
    rebuilt = (tables["orders"].join(tables["wines"], "nv").join(tables["clients"], "nb")
               .join(places_of, F.col("lieu").eqNullSafe(F.col("_lieu"))).select(*SALE_COLUMNS))
    original = sales(spark, data_dir).where(F.col("nb").isNotNull() & F.col("nv").isNotNull()).select(*SALE_COLUMNS)
    # One aggregate finds both sides. Nearly all rows differ, so they are spread before they are grouped:
    # else every task would first hold all wide rows of its share of the sheet.
    sides = (original.withColumn("_original", F.lit(True)).unionByName(rebuilt.withColumn("_original", F.lit(False)))
             .repartition("nb", "nv", "dates", "qte", "lieu"))
    both = sides.groupBy(*SALE_COLUMNS).agg(F.bool_or("_original").alias("sold"), F.bool_or(~F.col("_original")).alias("rebuilt"))
    return both.where("sold != rebuilt").select(*SALE_COLUMNS, F.when(F.col("sold"), "lost").otherwise("invented").alias("change"))


WINE_STOCK_BALANCE_SQL = """
WITH p AS (SELECT nv, coalesce(sum(qte), 0) AS produced, count(DISTINCT np) AS producers FROM wine_production WHERE np IS NOT NULL AND nv IS NOT NULL GROUP BY nv),
o AS (SELECT DISTINCT nb, nv, dates, qte, lieu FROM wine_sales WHERE nb IS NOT NULL AND nv IS NOT NULL),
b AS (SELECT nv, coalesce(sum(qte), 0) AS bought, count(DISTINCT nb) AS clients FROM o GROUP BY nv)
SELECT nv, coalesce(produced, 0)::BIGINT AS produced, coalesce(producers, 0)::BIGINT AS producers, coalesce(bought, 0)::BIGINT AS bought,
  coalesce(clients, 0)::BIGINT AS clients, (coalesce(produced, 0) - coalesce(bought, 0))::BIGINT AS balance
FROM p FULL JOIN b USING (nv)
"""


def wine_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottles produced, bought and left for every wine; a negative balance was sold beyond what was made.

    Each side is summed on its own before they meet, so no bottle counts once for every partner.
    """
    made = production_rows(production(spark, data_dir)).groupBy("nv").agg(
        F.sum("qte").alias("produced"), F.count_distinct("np").alias("producers"))
    sold = orders(sales(spark, data_dir)).groupBy("nv").agg(F.sum("qte").alias("bought"), F.count_distinct("nb").alias("clients"))
    counts = made.join(sold, "nv", "full").select("nv", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("produced", "producers", "bought", "clients")])
    return counts.withColumn("balance", F.col("produced") - F.col("bought"))
