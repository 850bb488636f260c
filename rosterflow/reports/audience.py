"""Reports on account demographics, registrations, relocations and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.instants import utc_date, utc_month
from rosterflow.functions.profile import age_band, email_key, has_one_at_sign
from rosterflow.operators import accounts
from rosterflow.operators.joins import LookupTable
from rosterflow.operators.ordered import OrderedGroups, lag_row, running_sum
from rosterflow.storage import materialize


def summarize_demographics(landed: DataFrame) -> DataFrame:
    """Compute account counts and mean age by nation, gender and age band, with all subtotals.

    ``rolled_up`` is the grouping ID, a bitmask of rolled-up dimensions: nation (4), gender (2) and age band (1).
    """
    dimensions = ["nation", "gender", "age_band"]
    valid_age = F.when(F.col("age") >= 0, F.col("age"))
    latest = accounts.current(landed, "nation", "gender", "age").withColumn(
        "age_band", age_band()
    )
    pre_aggregated = latest.groupBy(*dimensions).agg(
        F.count("*").alias("accounts"),
        F.sum(valid_age).alias("years"),
        F.count(valid_age).alias("aged"),
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("accounts").alias("accounts"),
        F.try_divide(F.sum("years"), F.sum("aged")).alias("mean_age"),
    )
    return cube.select("rolled_up", *dimensions, "accounts", "mean_age")


def count_monthly_registrations(landed: DataFrame) -> DataFrame:
    """Count registrations per nation and month, with a running total and the same month's prior-year count."""
    latest = accounts.current(landed, "nation", "registered_date", "landed_at")
    valid_registrations = latest.where(F.col("registered_date") <= F.col("landed_at"))
    monthly_counts = valid_registrations.groupBy(
        "nation", utc_month("registered_date").alias("month_start")
    ).agg(F.count("*").alias("registrations"))
    nation_window = Window.partitionBy("nation").orderBy(
        12 * F.year("month_start") + F.month("month_start")
    )
    return monthly_counts.withColumns(
        {
            "running_total": F.sum("registrations").over(nation_window),
            "year_before": F.coalesce(
                F.sum("registrations").over(nation_window.rangeBetween(-12, -12)),
                F.lit(0),
            ),
        }
    )


def find_top_cities(landed: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each nation's ``top_n`` cities by account count, with their share of the national total."""
    latest = accounts.current(landed, "nation", "city").where(
        F.col("nation").isNotNull() & F.col("city").isNotNull()
    )
    city_counts = latest.groupBy("nation", "city").agg(F.count("*").alias("accounts"))
    totals = city_counts.groupBy("nation").agg(F.sum("accounts").alias("total"))
    # Filtering on the rank lets Spark keep only each task's top cities before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("nation").orderBy(F.desc("accounts"), "city")
    )
    top_cities = city_counts.withColumn("city_rank", rank).where(
        F.col("city_rank") <= top_n
    )
    share = F.col("accounts") / F.col("total")
    return top_cities.join(totals, "nation").select(
        "nation", "city_rank", "city", "accounts", share.alias("nation_share")
    )


def compute_email_domain_shares(landed: DataFrame) -> DataFrame:
    """Compute each email domain's share of accounts and the cumulative share, largest domain first."""
    emails = accounts.current(landed, "email").select(
        email_key(F.col("email")).alias("email")
    )
    domain = F.substring_index("email", "@", -1).alias("email_domain")
    domain_counts = (
        emails.where(has_one_at_sign(F.col("email")))
        .groupBy(domain)
        .agg(F.count("*").alias("accounts"))
    )
    domain_counts = materialize(
        domain_counts.withColumn("smallness", -F.col("accounts")), "email-domains"
    )

    total = domain_counts.select(F.sum("accounts")).scalar()
    ordered = OrderedGroups.of(domain_counts, [], ["smallness", "email_domain"]).add(
        so_far=running_sum(F.col("accounts"))
    )
    return ordered.rows().select(
        "email_domain",
        "accounts",
        (F.col("accounts") / total).alias("account_share"),
        (F.col("so_far") / total).alias("cumulative_share"),
    )


def compute_country_coverage(landed: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute accounts per million people and median age by country. Unmatched nations share one null-key row."""
    country_lookup = LookupTable(
        countries.select("nation", F.col("nation").alias("listed")), ["nation"]
    )
    age_counts = country_lookup.join(
        accounts.current(landed, "nation", "age").groupBy("nation", "age").count()
    )
    # Compute the median from one frequency-weighted row per age rather than from individual accounts.
    nation_stats = age_counts.groupBy(F.col("listed").alias("nation")).agg(
        F.sum("count").alias("accounts"),
        F.percentile("age", 0.5, F.col("count")).alias("median_age"),
    )
    account_count = F.coalesce("accounts", F.lit(0))
    population = F.col("population")
    return countries.join(nation_stats, "nation", "full").select(
        "nation",
        "country_code",
        "world_region",
        account_count.alias("accounts"),
        F.when(population > 0, account_count * 1e6 / population).alias("per_million"),
        "median_age",
    )


def summarize_relocations(landed: DataFrame, countries: DataFrame) -> DataFrame:
    """Summarize account moves between countries, skipping rows whose nation is not in ``countries``."""
    matched = LookupTable(countries.select("nation"), ["nation"]).join(
        landed, "left_semi"
    )
    with_previous = (
        accounts.group_in_landing_order(matched, ["nation"])
        .add(before=lag_row("nation"))
        .rows()
    )
    moves = with_previous.where(F.col("before.nation") != F.col("nation"))
    flows = moves.groupBy(
        F.col("before.nation").alias("from_nation"), F.col("nation").alias("to_nation")
    ).agg(
        F.count("*").alias("moves"),
        F.count_distinct("username").alias("accounts"),
        F.min("landed_at").alias("first_move_at"),
        F.max("landed_at").alias("last_move_at"),
    )
    pair_keys = ["from_nation", "to_nation"]
    gross_moves = F.sum("moves").over(
        Window.partitionBy(F.least(*pair_keys), F.greatest(*pair_keys))
    )
    net_moves = 2 * F.col("moves") - gross_moves
    return flows.select(
        *pair_keys,
        "moves",
        "accounts",
        net_moves.alias("net_moves"),
        "first_move_at",
        "last_move_at"
    )


def compute_cohort_retention(landed: DataFrame) -> DataFrame:
    """Compute weekly retention: how many accounts in each first-seen week's cohort land again in later weeks."""
    active_weeks = accounts.aggregate_by_account(
        landed, weeks=F.collect_set(F.trunc(utc_date("landed_at"), "week"))
    )
    weekly_activity = active_weeks.select(
        F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    cohorts = weekly_activity.groupBy("cohort_week", weeks_later).agg(
        F.count("*").alias("active_accounts")
    )
    cohort_size = F.max("active_accounts").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumns(
        {
            "cohort_size": cohort_size,
            "return_share": F.col("active_accounts") / cohort_size,
        }
    )
