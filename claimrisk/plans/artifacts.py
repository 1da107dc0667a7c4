"""Save and load fitted artifacts: peer statistics, baselines and models.

Tables are stored as Parquet and the remaining values as JSON, so loading never executes serialized code.
"""

from dataclasses import asdict
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from claimrisk.distributed.concurrency import run_concurrently
from claimrisk.distributed.lookup import Lookup
from claimrisk.operators.classifier import Feature, FraudModel
from claimrisk.operators.indicators import PeerStatistics, ProviderVolumes
from claimrisk.operators.scoring import Baseline, ScoreScale, ScoringRules
from claimrisk.operators.splits import Holdout
from claimrisk.sources.files import Location
from claimrisk.sources.versions import Version, resolve

# The leading underscore makes Spark skip this directory when reading a table stored in the same version.
_STATISTICS_DIR = "_statistics"
_PEERS = f"{_STATISTICS_DIR}/peers.json"
_BASELINE = f"{_STATISTICS_DIR}/baseline.json"
_CLASSIFIER = "classifier.json"
_HOLDOUT = "holdout.json"


def save_peer_statistics(
    spark: SparkSession, peers: PeerStatistics, version: Version
) -> None:
    """Save the category and provider lookup tables, along with their measured sizes."""
    lookups = {"categories": peers.categories, "provider_volumes": peers.volumes.counts}
    write_tasks = (
        partial(lookup.rows.write.parquet, version / f"{_STATISTICS_DIR}/{name}")
        for name, lookup in lookups.items()
    )
    run_concurrently(spark, *write_tasks)
    table_metadata = {
        name: {
            "keys": lookup.keys,
            "size": lookup.size,
            "schema": lookup.rows.schema.jsonValue(),
        }
        for name, lookup in lookups.items()
    }
    volume_stats = {
        "volume_mean": peers.volumes.mean,
        "volume_scale": peers.volumes.scale,
    }
    Location(spark, version / _PEERS).write_json(volume_stats | table_metadata)


def load_peer_statistics(spark: SparkSession, path: str) -> PeerStatistics:
    """Load the peer statistics saved with a baseline, a model or scored claims."""
    version_dir = resolve(spark, path)
    metadata = Location(spark, f"{version_dir}/{_PEERS}").read_json()

    def load_lookup(name: str) -> Lookup:
        schema = StructType.fromJson(metadata[name]["schema"])
        df = spark.read.schema(schema).parquet(
            f"{version_dir}/{_STATISTICS_DIR}/{name}"
        )
        return Lookup(df, tuple(metadata[name]["keys"]), metadata[name]["size"])

    volumes = ProviderVolumes(
        load_lookup("provider_volumes"),
        metadata["volume_mean"],
        metadata["volume_scale"],
    )
    return PeerStatistics(load_lookup("categories"), volumes)


def save_baseline(spark: SparkSession, baseline: Baseline, version: Version) -> None:
    """Save the scoring rules, peer statistics, score range and threshold."""
    save_peer_statistics(spark, baseline.peers, version)
    Location(spark, version / _BASELINE).write_json(
        {"rules": asdict(baseline.rules), "scale": asdict(baseline.scale)}
    )


def has_baseline(spark: SparkSession, version_dir: str) -> bool:
    """Return whether the version directory contains a saved baseline."""
    return Location(spark, f"{version_dir}/{_BASELINE}").exists()


def load_baseline(spark: SparkSession, path: str) -> Baseline:
    """Load the current baseline at ``path``."""
    version_dir = resolve(spark, path)
    metadata = Location(spark, f"{version_dir}/{_BASELINE}").read_json()
    return Baseline(
        ScoringRules(**metadata["rules"]),
        load_peer_statistics(spark, version_dir),
        ScoreScale(**metadata["scale"]),
    )


def save_model(spark: SparkSession, model: FraudModel, version: Version) -> None:
    """Save the coefficients, scaling parameters and ordered feature names."""
    Location(spark, version / _CLASSIFIER).write_json(asdict(model))


def load_model(spark: SparkSession, path: str) -> FraudModel:
    """Load the current model at ``path``."""
    params = Location(spark, f"{resolve(spark, path)}/{_CLASSIFIER}").read_json()
    features = tuple(Feature(**feature) for feature in params["features"])
    return FraudModel(features, tuple(params["coefficients"]), params["intercept"])


def save_holdout(
    spark: SparkSession, holdout: Holdout, claims_digest: list[int], version: Version
) -> None:
    """Save the holdout split definition and the digest of the claims it was sampled from."""
    Location(spark, version / _HOLDOUT).write_json(
        asdict(holdout) | {"claims_digest": claims_digest}
    )


def load_holdout(spark: SparkSession, path: str) -> tuple[Holdout, list[int]]:
    """Load the holdout split and claims digest saved with the current model at ``path``."""
    metadata = Location(spark, f"{resolve(spark, path)}/{_HOLDOUT}").read_json()
    return (
        Holdout(metadata["seed"], tuple(metadata["last_draws"])),
        metadata["claims_digest"],
    )
