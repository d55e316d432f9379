"""End-to-end project jobs. ``bookings`` and ``split_mirrors`` are declared in project files."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, to_date

from quayside.frames import union_with_label
from quayside.functions.times import month_id
from quayside.jobs.app import SNAPSHOT_TIME
from quayside.jobs.loading import ZONES
from quayside.operators.joins import as_of_join
from quayside.plans.models import Model, Run
from quayside.project import Project, ProjectConfig
from quayside.project_file import read_project
from quayside.scratch import materialize
from quayside.sources.datasets import read_table
from quayside.sources.seeds import Seed
from quayside.sources.warehouse import Warehouse

BOOKINGS_PROJECT_DIR = Path(__file__).with_name("bookings")
SPLIT_MIRRORS_PROJECT_DIR = Path(__file__).with_name("split_mirrors")

TAX_RATES = Seed(
    name="tax_rates",
    column_types="zone_code string NOT NULL, valid_from date NOT NULL, "
    "tax_rate decimal(5,2) NOT NULL",
    delimiter=";",
    unique_key=["zone_code", "valid_from"],
    formats=ZONES.formats,
)


def project_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the project file's replication, models and tests, and return the monthly revenue mart."""
    project = Project(
        read_project(BOOKINGS_PROJECT_DIR),
        warehouse or Warehouse.scratch(spark),
        data_dir,
    )
    project.build()
    return project.warehouse.read("mart_monthly_revenue")


def mirror_compacted_status(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the project's mirror, compact its logs, and report keys and position per destination."""
    project = Project(
        read_project(BOOKINGS_PROJECT_DIR),
        warehouse or Warehouse.scratch(spark),
        data_dir,
    )
    project.replicate(run_time=SNAPSHOT_TIME)
    (mirror,) = project.mirrors()
    for replica in mirror.replicas.values():
        replica.compact(full=True)
    return mirror.status()


def project_install_mirrors(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Install two mirrors from a project file, and read their live rows as declared sources."""
    project = Project(
        read_project(SPLIT_MIRRORS_PROJECT_DIR),
        warehouse or Warehouse.scratch(spark),
        data_dir,
    )
    project.replicate(run_time=SNAPSHOT_TIME)
    sources = {
        src.spec.name: project.source(src.source, src.spec.name)
        for src in project.config.sources
    }
    value_columns = ["longitude", "country", "hits"]
    return union_with_label("destination", sources).select(
        "destination", "id", *value_columns, "_version"
    )


def zone_taxes(run: Run) -> DataFrame:
    """Aggregate visits and tax by zone and month, using the rate effective on each visit date.

    Rates change only at day boundaries, so visits are pre-aggregated by day before both joins.
    """
    totals = F.sum("visits").alias("visits"), F.sum("amount").cast(
        "decimal(24,2)"
    ).alias("amount")
    visits = run.ref("src_visits").withColumns({"day": to_date("ts"), "visits": lit(1)})
    zones = run.ref("src_places").selectExpr("id AS place_id", "zone_code")
    place_days = (
        visits.groupBy("place_id", "day").agg(*totals).join(zones, "place_id", "left")
    )
    zone_days = materialize(place_days.groupBy("zone_code", "day").agg(*totals))
    rates = run.ref(TAX_RATES.name).withColumnRenamed("valid_from", "day")
    with_rates = as_of_join(zone_days, rates, ["zone_code"], "day")
    tax = expr("coalesce(sum(amount * match.tax_rate * 0.01), 0)").cast("decimal(30,6)")
    return with_rates.groupBy("zone_code", month_id("day").alias("month_id")).agg(
        F.sum("visits").alias("visits"),
        expr("sum(if(match IS NULL, visits, 0))").alias("unrated"),
        tax.alias("tax"),
    )


def seed_lookup_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the tax rate seed, mapping columns by header, and build the monthly zone tax mart."""
    config = ProjectConfig(
        inputs=["src_places", "src_visits"],
        seeds=[(TAX_RATES, read_table(spark, data_dir, "lookup_lines"))],
        models=[Model("zone_taxes", zone_taxes, "table", depends_on=[TAX_RATES.name])],
    )
    project = Project(config, warehouse or Warehouse.scratch(spark), data_dir)
    project.build()
    return project.warehouse.read("zone_taxes")
