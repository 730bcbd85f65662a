"""Cache embeddings of clean names in a warehouse, so each model encodes a name only once."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame

from spendlink.functions.expressions import aliased_columns, quoted, text_literal
from spendlink.functions.names import clean_name
from spendlink.matching.vectors import (
    TRIGRAM_ENCODER,
    Encoder,
    TableEncoder,
    encode_clean_names,
)
from spendlink.operators.joins import lookup_join
from spendlink.sources.checkpoints import checkpoint, checkpoint_with_metrics
from spendlink.sources.warehouse import Snapshot, Warehouse

VECTOR_TABLE = "encoded_names"


@dataclass(frozen=True)
class VectorStore:
    """One model's embedding cache, in a table of ``encoder``, ``clean_name``, ``encoded_run`` and ``embedding``.

    Each model has its own append-only partition. Give a retrained model a new name.

    Attributes:
        warehouse: the warehouse that holds the table.
        model: the name under which the vectors are stored.
        encoder: the encoder used to compute missing vectors.
    """

    warehouse: Warehouse
    model: str
    encoder: Encoder | TableEncoder = TRIGRAM_ENCODER

    def refresh(self, df: DataFrame, column: str, run_no: int | None = None) -> int:
        """Clean the raw names in ``column``, encode and store those not yet cached, and return how many were added.

        Null names are skipped. A run's vectors are committed atomically, so an interrupted run is safe to retry.
        They are tagged with ``run_no``, which defaults to one more than that of the last run that stored anything.
        """
        names = (
            df.filter(f"{quoted(column)} IS NOT NULL").select(quoted(column)).distinct()
        )
        return self._add(
            checkpoint(
                names.select(
                    *aliased_columns(clean_name=clean_name(quoted(column)))
                ).distinct()
            ),
            run_no,
        )

    def as_encoder(self) -> TableEncoder:
        """Return an encoder for the matcher that uses this store as a read-through cache."""

        def embed(clean_names: DataFrame) -> DataFrame:
            clean_names = checkpoint(clean_names)
            self._add(clean_names)
            return self._stored(self.warehouse.snapshot(), clean_names).select(
                "clean_name", "embedding"
            )

        return TableEncoder(embed)

    def _stored(self, snapshot: Snapshot, clean_names: DataFrame) -> DataFrame:
        model_vectors = snapshot.read(
            VECTOR_TABLE, [hashlib.sha1(self.model.encode()).hexdigest()]
        )
        return lookup_join(
            model_vectors, clean_names, ["clean_name"], "semi", rescan=True
        )

    def _add(self, clean_names: DataFrame, run_no: int | None = None) -> int:
        with self.warehouse.update() as update:
            if table_exists := VECTOR_TABLE in update.before.tables:
                clean_names = clean_names.join(
                    self._stored(update.before, clean_names), "clean_name", "anti"
                )
            missing_names, name_metrics = checkpoint_with_metrics(
                clean_names, names="count(*)"
            )
            if table_exists and not name_metrics["names"]:
                return 0
            metadata = update.before.notes.get(VECTOR_TABLE, {"run": 0, "lengths": {}})
            run_no = metadata["run"] + 1 if run_no is None else run_no
            vectors = encode_clean_names(missing_names, self.encoder).selectExpr(
                f"{text_literal(self.model)} AS encoder",
                "clean_name",
                f"{run_no} AS encoded_run",
                "CAST(embedding AS array<float>) AS embedding",
            )
            vectors, vector_metrics = checkpoint_with_metrics(
                vectors, lengths="collect_set(size(embedding))"
            )
            dimensions = sorted(
                {*vector_metrics["lengths"], *metadata["lengths"].get(self.model, [])}
            )
            if len(dimensions) > 1:
                raise ValueError(
                    f"The vectors of {self.model} would have the lengths {dimensions}. Is it another model?"
                )
            update.append(VECTOR_TABLE, vectors, partition_by="sha1(encoder)")
            update.notes[VECTOR_TABLE] = {
                "run": run_no,
                "lengths": metadata["lengths"] | {self.model: dimensions},
            }
        return name_metrics["names"]
