"""Generate synthetic claims at any scale for end-to-end tests.

Every value is a function of the row number and the seed, so rows are generated in parallel and
are reproducible on any cluster.
"""

import datetime
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    cos,
    date_add,
    exp,
    format_string,
    get,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    when,
)

from claimrisk.functions.draws import DEFAULT_SEED, seeded_randint, seeded_hash
from claimrisk.functions.numbers import clip, round_to

# Provider categories (assigned to providers round-robin) and claim regions.
CATEGORIES = (
    "GP",
    "Pharmacy",
    "Specialist",
    "Hospital",
    "Dentist",
    "Physiotherapist",
    "Optometrist",
    "Psychiatrist",
    "Cardiologist",
    "Dermatologist",
    "Oncologist",
    "Radiologist",
)
REGIONS = ("Leinster", "Munster", "Connacht", "Ulster")

# Synthetic dataset parameters: default sizes, date range, amount distribution and resubmission rate.
CLAIM_COUNT = 50_000
PROVIDER_COUNT = 100
PATIENT_COUNT = 5_000
DRUG_COUNT = 50
START_DATE = datetime.date(2022, 1, 1)
DATE_RANGE_DAYS = 729
LOG_AMOUNT_MEAN, LOG_AMOUNT_DEVIATION = 4.5, 0.6
TYPICAL_AMOUNT_RANGE = (20, 500)
INFLATED_AMOUNT_RANGE = (500, 2000)
INFLATED_FRACTION = 0.02
RESUBMITTED_FRACTION = 0.05


def sample_uniform(key: Column | str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed double strictly between 0 and 1."""
    return (shiftrightunsigned(seeded_hash(key, salt, seed), 12) + 0.5) / 2.0**52


def sample_normal(key: Column | str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a standard normal double using the Box-Muller transform."""
    radius = sqrt(log(sample_uniform(key, f"{salt} radius", seed)) * -2.0)
    return radius * cos(sample_uniform(key, f"{salt} angle", seed) * math.tau)


def format_id(prefix: str, index: Column, width: int) -> Column:
    """Format a zero-based ``index`` as a one-based id, zero-padded to at least ``width`` digits."""
    return format_string(f"{prefix}_%0{width}d", index + 1)


def generate_providers(
    spark: SparkSession, providers: int = PROVIDER_COUNT
) -> DataFrame:
    """Generate the provider dimension table that matches ``generate_claims``."""
    row_id = col("id")
    return spark.range(providers).select(
        format_id("PROV", row_id, 4).alias("provider_id"),
        _get_name_at_index(CATEGORIES, row_id % len(CATEGORIES)).alias(
            "provider_category"
        ),
    )


def generate_claims(
    spark: SparkSession,
    claims: int = CLAIM_COUNT,
    providers: int = PROVIDER_COUNT,
    patients: int = PATIENT_COUNT,
    drugs: int = DRUG_COUNT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate raw claims, without a provider category or a label."""
    row_id = col("id")

    def randint(upper_bound: int, salt: str) -> Column:
        return seeded_randint(row_id, upper_bound, salt, seed)

    def uniform(salt: str) -> Column:
        return sample_uniform(row_id, salt, seed)

    typical_amount = exp(
        sample_normal(row_id, "amount", seed) * LOG_AMOUNT_DEVIATION + LOG_AMOUNT_MEAN
    )
    low, high = INFLATED_AMOUNT_RANGE
    amount = when(
        uniform("inflated") < INFLATED_FRACTION,
        uniform("inflated amount") * (high - low) + low,
    )
    submission_count = when(
        uniform("resubmitted") < RESUBMITTED_FRACTION, randint(2, "submissions") + 2
    )
    return spark.range(claims).select(
        format_id("CLM", row_id, 7).alias("claim_id"),
        format_id("PROV", randint(providers, "provider"), 4).alias("provider_id"),
        format_id("DRUG", randint(drugs, "drug"), 3).alias("drug_code"),
        round_to(
            amount.otherwise(clip(typical_amount, *TYPICAL_AMOUNT_RANGE)), 2
        ).alias("claim_amount"),
        date_add(lit(START_DATE), randint(DATE_RANGE_DAYS, "day").cast("int")).alias(
            "claim_date"
        ),
        format_id("PAT", randint(patients, "patient"), 5).alias("patient_id"),
        submission_count.otherwise(1).alias("submission_count"),
        _get_name_at_index(REGIONS, randint(len(REGIONS), "region")).alias("region"),
    )


def _get_name_at_index(names: tuple[str, ...], index: Column) -> Column:
    return get(lit(list(names)), index.cast("int"))
