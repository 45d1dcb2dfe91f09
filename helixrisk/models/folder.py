"""Storage for the three classifiers and the entity lookup and feature schema they were trained with."""

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from helixrisk.errors import InvalidInputError, MissingInputError
from helixrisk.models.network import Network
from helixrisk.models.trees import BoostedTrees
from helixrisk.operators.ensemble import MODELS, decision
from helixrisk.operators.features import CATEGORIES_SCHEMA, FeatureSchema, Field, encode
from helixrisk.operators.lookups import LOOKUP_SCHEMA
from helixrisk.sources import filesystem
from helixrisk.sources.published import (
    current_version,
    new_version,
    publish,
    read_published,
    require_current_version,
)
from helixrisk.staging import run_concurrently

LOOKUP, SCHEMA = "entity_lookup", "feature_schema"

Classifier = BoostedTrees | Network
_CLASSIFIERS = {"tree_a": BoostedTrees, "tree_b": BoostedTrees, "net": Network}


@dataclass(frozen=True)
class Scorer:
    """The loaded artifacts needed for inference. Nothing is fitted on the rows being scored."""

    lookup: DataFrame
    schema: FeatureSchema
    classifiers: Mapping[str, Classifier]

    def score_encoded(self, rows: DataFrame) -> DataFrame:
        """Add each model's probability ``p_*`` and predicted label ``y_*`` to rows with a ``features`` column."""
        for name, classifier in self.classifiers.items():
            rows = classifier.with_probability(rows, f"p_{name}")
        return rows.withColumns(
            {f"y_{name}": decision(f"p_{name}") for name in self.classifiers}
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Encode valid examples with the stored schema and score them."""
        return self.score_encoded(
            encode(examples, self.schema).select(
                "example_no", "row_id", "gene", "drug_name", "features"
            )
        )


@dataclass(frozen=True)
class ModelStore:
    """Versioned model artifacts. Each is published separately, so its previous version stays readable during writes."""

    spark: SparkSession
    path: str

    def has(self, artifact: str, fingerprint: str | None = None) -> bool:
        """Return whether the artifact exists and matches the ``fingerprint`` of inputs and settings, if given."""
        return (
            current_version(self.spark, f"{self.path}/{artifact}", fingerprint)
            is not None
        )

    def versions(self) -> list[str]:
        """Return the current version of every scoring artifact. Scores become stale when any of these changes."""
        return [
            require_current_version(self.spark, f"{self.path}/{artifact}")
            for artifact in (*MODELS, LOOKUP, SCHEMA)
        ]

    def _schema_version(self) -> str:
        return require_current_version(self.spark, f"{self.path}/{SCHEMA}").rpartition(
            "/"
        )[2]

    def fits_schema(self, name: str) -> bool:
        """Return whether a saved classifier was trained on the current schema. A new schema may reindex categories."""
        return self.load_card(name)["schema_version"] == self._schema_version()

    def save_lookup(self, lookup: DataFrame) -> DataFrame:
        """Save the entity lookup as JSON Lines and return a DataFrame that reads the saved copy."""
        return publish(lookup, f"{self.path}/{LOOKUP}", "json")

    def load_lookup(self) -> DataFrame:
        return read_published(
            self.spark, f"{self.path}/{LOOKUP}", "json", LOOKUP_SCHEMA
        )

    def save_schema(self, schema: FeatureSchema) -> None:
        """Save the fields as one JSON document and their category lists as JSON Lines."""
        with new_version(self.spark, f"{self.path}/{SCHEMA}") as version_dir:
            schema.categories.write.json(f"{version_dir}/categories")
            filesystem.write_json(
                self.spark,
                f"{version_dir}/fields.json",
                [asdict(field) for field in schema.fields],
            )

    def load_schema(
        self, factory: Callable[[], FeatureSchema] | None = None
    ) -> FeatureSchema:
        """Load the stored schema. If it is missing, build and save one with ``factory``, or raise if none is given."""
        if factory and not self.has(SCHEMA):
            self.save_schema(factory())
        version_dir = require_current_version(self.spark, f"{self.path}/{SCHEMA}")
        fields = [
            Field(**field)
            for field in filesystem.read_json(self.spark, f"{version_dir}/fields.json")
        ]
        return FeatureSchema(
            fields, self.spark.read.json(f"{version_dir}/categories", CATEGORIES_SCHEMA)
        )

    def save_classifier(
        self,
        name: str,
        classifier: Classifier,
        schema: FeatureSchema,
        report: Mapping,
        fingerprint: str,
    ) -> None:
        """Save a classifier with its model card: input width, training fields, schema version and ``report``."""
        fields = [asdict(field) for field in schema.fields]
        card = {
            "input_width": len(fields),
            "fields": fields,
            "schema_version": self._schema_version(),
            **report,
        }
        with new_version(self.spark, f"{self.path}/{name}", fingerprint) as version_dir:
            classifier.save(self.spark, version_dir)
            filesystem.write_json(self.spark, f"{version_dir}/card.json", card)

    def load_card(self, name: str) -> dict:
        return filesystem.read_json(
            self.spark,
            f"{require_current_version(self.spark, f'{self.path}/{name}')}/card.json",
        )

    def load_classifier(self, name: str) -> Classifier:
        return _CLASSIFIERS[name].load(
            self.spark, require_current_version(self.spark, f"{self.path}/{name}")
        )

    def load_scorer(self) -> Scorer:
        """Load all artifacts, failing fast with a list of any that are missing or stale."""
        missing = [
            artifact for artifact in (*MODELS, LOOKUP, SCHEMA) if not self.has(artifact)
        ]
        if missing:
            raise MissingInputError(
                f"The model folder {self.path} lacks {', '.join(missing)}"
            )
        stale = [name for name in MODELS if not self.fits_schema(name)]
        if stale:
            raise InvalidInputError(
                f"{', '.join(stale)} in {self.path} were trained on another feature schema"
            )
        classifiers = run_concurrently(
            self.spark, *(partial(self.load_classifier, name) for name in MODELS)
        )
        return Scorer(
            self.load_lookup(),
            self.load_schema(),
            dict(zip(MODELS, classifiers, strict=True)),
        )
