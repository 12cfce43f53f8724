"""Jaccard self-join of a corpus: exact-duplicate classes, similarity edges between them and connected components."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.naming import quoted
from sluicebox.llm.jaccard.components import find_connected_components
from sluicebox.llm.jaccard.probing import find_candidate_groups
from sluicebox.llm.jaccard.screening import build_sketches, find_candidate_fingerprints
from sluicebox.llm.jaccard.segments import SimilarityConfig
from sluicebox.llm.jaccard.tiles import PendingPairs, likely_tiles, verify_candidates
from sluicebox.llm.tasks import prompt_shuffle_cleanup
from sluicebox.operators.joins import lookup_join
from sluicebox.storage import ScratchFolder, materialize


@dataclass(frozen=True)
class JaccardJoin:
    """Exact self-join that matches every document pair meeting the similarity threshold, with no truncation.

    Input documents need `doc_id` and `text`; other columns are ignored. A null text or one without words
    has an empty shingle set and matches nothing. Rows with a null id also match nothing. Duplicate input
    rows produce duplicate output rows. If several texts share an id, each gets the component of its own
    class; edges are keyed by id, so such texts can merge components. Empty input produces empty output.
    """

    similarity: SimilarityConfig
    # One row per document: doc_id, n_shingles and class_id (the smallest id with the same shingle set).
    members: DataFrame
    _suspects: DataFrame
    _meetings: DataFrame

    @classmethod
    def of(
        cls, documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ) -> JaccardJoin:
        texts = documents.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text")
        with prompt_shuffle_cleanup(documents.sparkSession):
            members, candidate_ids = _find_classes_and_candidates(texts, similarity)
            candidates = materialize(
                lookup_join(texts, candidate_ids, "doc_id").distinct()
            )
            candidate_groups = materialize(
                find_candidate_groups(candidates, similarity)
            )
        return cls(
            similarity,
            members,
            candidates,
            candidate_groups.withColumn("component", F.col("doc_id")),
        )

    def links(self) -> DataFrame:
        """Return all edges between classes as `class_id` < `other_class_id`, with `n_common` and `n_union`.

        The edge count is quadratic in the size of a near-duplicate group. `components` does not need every edge.
        """
        tiles = PendingPairs(self._meetings).covering_tiles()
        endpoint_exprs = (
            "least(doc_id, other_id) AS class_id",
            "greatest(doc_id, other_id) AS other_class_id",
        )
        verified_pairs = verify_candidates(
            tiles, self._suspects, self.similarity, spanning=False
        )
        return verified_pairs.selectExpr(
            *endpoint_exprs, "n_common", "n_union"
        ).distinct()

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` (the smallest reachable id) and `class_id` per document.

        Cheap passes connect most of each component; the final pass verifies all candidate pairs still unconnected.
        """
        candidate_groups, parent_mappings = self._meetings, []

        def merge_components(tiles: DataFrame) -> DataFrame:
            verified_pairs = verify_candidates(
                tiles, self._suspects, self.similarity, spanning=True
            )
            parent_mappings.append(
                find_connected_components(
                    verified_pairs.select("component", "other_component")
                )
            )
            return _merged(candidate_groups, parent_mappings[-1])

        with prompt_shuffle_cleanup(self.members.sparkSession):
            candidate_groups = materialize(
                merge_components(likely_tiles(candidate_groups))
            )
            pending_pairs = PendingPairs(candidate_groups)
            if pending_pairs.are_many():
                pending_pairs = PendingPairs(
                    materialize(merge_components(pending_pairs.likely_tiles()))
                )
            merge_components(pending_pairs.covering_tiles())
        labelled_df = reduce(
            _merged,
            parent_mappings,
            self.members.withColumn("component", F.col("class_id")),
        )
        return labelled_df.selectExpr(
            "doc_id", "n_shingles", "component AS component_id", "class_id"
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component, the one with the smallest id, with all its columns. Null ids are dropped."""
    canonical_ids = (
        JaccardJoin.of(documents, similarity)
        .components()
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    rows = documents.select(
        "doc_id", F.struct(*map(quoted, documents.columns)).alias("document")
    )
    dedup_expr = F.expr("min_by(document, xxhash64(document.text)) AS document")
    return (
        rows.join(canonical_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(dedup_expr)
        .select("document.*")
    )


def _find_classes_and_candidates(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the members of all classes, and the id and shingle count of each class that may have a match."""
    scratch_folder = ScratchFolder(texts.sparkSession, "sketches")
    sketches = scratch_folder.store(build_sketches(texts, similarity))
    rows = sketches.filter("indexed").select("doc_id", "fingerprint", "n_shingles")
    representatives = rows.groupBy("fingerprint").agg(
        F.min("doc_id").alias("class_id"), F.min("n_shingles").alias("size")
    )
    candidate_flags = (
        find_candidate_fingerprints(sketches)
        .distinct()
        .withColumn("suspect", F.lit(True))
    )
    classes = materialize(representatives.join(candidate_flags, "fingerprint", "left"))
    class_id_expr = "IF(n_shingles = 0 OR doc_id IS NULL, doc_id, class_id) AS class_id"
    members = materialize(
        rows.join(classes, "fingerprint").selectExpr(
            "doc_id", "n_shingles", class_id_expr
        )
    )
    scratch_folder.discard()
    return members, classes.filter("suspect").selectExpr(
        "class_id AS doc_id", "size AS n_shingles"
    )


def _merged(rows: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each `component` with its parent, if it has one."""
    joined_df = rows.join(
        parents.withColumnRenamed("node", "component"), "component", "left"
    )
    return joined_df.withColumn("component", F.coalesce("parent", "component")).drop(
        "parent"
    )
