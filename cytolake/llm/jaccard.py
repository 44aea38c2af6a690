"""Exact Jaccard similarity self-join on word n-gram sets using vertical partitioning (based on Rong et al., 2017).

N-grams are identified and ordered by a 64-bit hash. The hash space is split into equal ranges (*fragments*), which
split each set into *segments*. Candidate pairs and their overlaps are computed per fragment (see ``fragment_join``),
then the partial counts are summed. N-grams whose hashes collide are treated as equal.

Three lossless filters reduce the number of candidate pairs:

- The leading fragments are joined first. A document with too many unshared n-grams in them cannot reach the
  threshold. This prunes most of a corpus using only a fraction of its n-grams.
- Prefix filtering: two similar sets must share an n-gram that is among the rarest in both. This determines which
  blocks of documents are compared.
- When only connected components are needed, documents already in the same component are not compared, so a cluster
  of near-duplicates costs a few comparisons per member instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.functions.arrays import concatenated_ranges, to_lists
from cytolake.llm import fragment_join, frames
from cytolake.llm.components import connected_components
from cytolake.llm.texts import (
    ASCII_WHITESPACE,
    Texts,
    sizes_to_offsets,
    changes,
    mix64,
    find_runs,
    span_hashes,
    stable_argsort,
    text_batches,
)
from cytolake.runtime import (
    create_local_dataframe,
    lookup,
    build_lookup_with_cleanup,
    materialize,
    materialize_with_cleanup,
)

# Approximate number of probe documents per n-gram in the first iteration, and the factor by which that
# number grows in each later iteration until no documents remain.
INITIAL_PROBES = 3
PROBE_GROWTH_FACTOR = 8
BYTES_PER_WORD = 6

_POSTING_DTYPE = np.dtype([("gram", "u4"), ("id", "i8"), ("size", "u4")])
_HASHED_POSTING_DTYPE = np.dtype([("gram", "u8"), ("id", "i8"), ("size", "u4")])
_UNSHARED_COUNT_DTYPE = np.dtype([("id", "i8"), ("size", "u4"), ("n_unshared", "u4")])


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. Sets of ``n_words``-grams are linked when ``100 * intersection >= percent * union``."""

    n_words: int = 5
    percent: int = 80
    n_fragments: int = 4

    def __post_init__(self):
        if self.n_words < 1 or self.n_fragments < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "n_words and n_fragments must be positive, and percent between 1 and 100"
            )

    @property
    def n_leading(self) -> int:
        """Number of fragments covering about twice the fraction of unshared n-grams a linked document can have."""
        return min(
            self.n_fragments, 2 * (100 - self.percent) * self.n_fragments // 100 + 1
        )

    def fragment_of(self, grams: np.ndarray) -> np.ndarray:
        return ((grams >> 32) * self.n_fragments >> 32).view(np.int64)


class SimilarityGraph(NamedTuple):
    """Full result of the similarity join. Documents with identical sets share a representative and are never paired.

    ``members`` has each document's id, ``n_shingles`` and ``original_id`` (its representative: the smallest id with
    the same set). ``links`` has pairs of representatives, ``first_id < second_id``, with their ``intersection_size``
    and ``union_size``.
    """

    members: DataFrame
    links: DataFrame


def find_similarity_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``n_words`` words
    yields a single n-gram. A null or blank text has no n-grams and no links. Rows are deduplicated by id,
    keeping the text that sorts last. A row with a null id has no links and a null component.
    Texts are never truncated, and a task needs about ten times a text's size in memory. Other columns are
    ignored, and empty input returns no rows.
    """
    corpus = _prepare_corpus(docs, id_col, text_col)

    def assign_components() -> DataFrame:
        isolated, candidates, distinct_sets = _deduplicate_sets(corpus, similarity)
        labels = _label_components(distinct_sets, similarity).withColumnRenamed(
            "id", "original"
        )
        members = candidates.join(labels, "original", "left").select(
            "id", "size", F.coalesce("component", "original")
        )
        components = members.union(isolated)
        return components.toDF(id_col, "n_shingles", "component_id")

    return materialize_with_cleanup(docs.sparkSession, assign_components)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each similarity component. Rows with a null id are also kept."""
    docs = frames.deduplicate_by_id(docs, id_col, frames.utf8_bytes(text_col))
    components = find_similarity_components(docs, similarity, id_col, text_col)
    duplicates = lookup(
        components.filter(F.col(id_col) != F.col("component_id")).select(id_col)
    )
    return docs.join(duplicates, docs[id_col] == duplicates[id_col], "left_anti")


def build_similarity_graph(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarityGraph:
    """Return all links between distinct sets, with exact overlaps, and each document's representative.

    Edge cases follow ``find_similarity_components``: a blank text is its own representative, and a row with a null id
    has none. A cluster of distinct but mutually similar texts produces a quadratic number of links. That work is
    split into bounded blocks, but prefer ``find_similarity_components`` for near-duplicate removal, as it avoids it.
    """
    isolated, candidates, distinct_sets = _deduplicate_sets(
        _prepare_corpus(docs, id_col, text_col), similarity
    )

    def build_links() -> DataFrame:
        postings = materialize(
            _build_prefix_postings(distinct_sets, similarity)
        ).withColumn("component", F.col("id"))
        members = fragment_join.assign_blocks(
            postings.join(lookup(_find_unresolved_tokens(postings)), "token"),
            F.lit(True),
        )
        return _find_links(members, distinct_sets, similarity).toDF(
            "first_id", "second_id", "intersection_size", "union_size"
        )

    members = candidates.union(isolated).toDF(id_col, "n_shingles", "original_id")
    return SimilarityGraph(
        materialize(members), materialize_with_cleanup(docs.sparkSession, build_links)
    )


def count_links(graph: SimilarityGraph) -> DataFrame:
    """Return ``graph.members`` with ``n_links``, the number of other linked documents, including exact duplicates."""
    sizes = graph.members.dropna(subset="original_id").groupBy("original_id").count()
    directed_edges = graph.links.selectExpr(
        "stack(2, first_id, second_id, second_id, first_id) AS (original_id, partner)"
    )
    neighbor_sizes = directed_edges.join(
        sizes.toDF("partner", "count"), "partner"
    ).select("original_id", "count")
    totals = (
        sizes.union(neighbor_sizes)
        .groupBy("original_id")
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    with_counts = graph.members.join(
        lookup(totals.filter("n_links > 0")), "original_id", "left"
    )
    return with_counts.select(
        *graph.members.columns, F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def shingle_sets(texts: Texts, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct n-gram hashes, and the number of hashes per text."""
    starts, ends = texts.spans(~texts.among(ASCII_WHITESPACE))
    word_counts = np.diff(np.searchsorted(starts, texts.offsets))
    # Zero-pad each text so that n-grams never cross text boundaries and short texts still yield a full n-gram.
    padded_offsets = sizes_to_offsets(word_counts + n_words - 1)
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[concatenated_ranges(padded_offsets[:-1], word_counts)] = span_hashes(
        texts.data.lower(), starts, ends
    )
    grams = word_hashes
    for step in range(1, n_words):
        grams = mix64(grams[:-1], 1) + word_hashes[step:]
    counts = np.where(word_counts > 0, np.maximum(word_counts - n_words + 1, 1), 0)
    grams = grams[concatenated_ranges(padded_offsets[:-1], counts)]
    bounds = sizes_to_offsets(counts)
    for doc_grams in np.split(grams, bounds[1:-1]):
        doc_grams.sort()
    distinct_indices = np.flatnonzero(changes(grams, np.repeat(bounds[:-1], counts)))
    return grams[distinct_indices], np.diff(np.searchsorted(distinct_indices, bounds))


def _prepare_corpus(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    corpus = docs.select(
        F.col(id_col).cast("long").alias("id"),
        frames.utf8_bytes(text_col).alias("text"),
    )
    return frames.deduplicate_by_id(corpus, "id", F.col("text"))


def _deduplicate_sets(
    corpus: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return isolated and candidate documents, both as ``(id, size, original)``, and the candidates' distinct sets."""
    isolated = lookup(_find_isolated_documents(corpus, similarity))
    sets = materialize(
        _build_segmented_sets(corpus.join(isolated, "id", "left_anti"), similarity)
    )
    representatives = lookup(
        sets.filter("size > 0").groupBy("digest").agg(F.min("id").alias("original"))
    )
    representative_id = F.when(
        F.col("id").isNotNull(), F.coalesce("original", "id")
    ).alias("original")
    return (
        isolated.withColumn("original", F.col("id")),
        sets.join(representatives, "digest", "left").select(
            "id", "size", representative_id
        ),
        sets.join(representatives, F.col("id") == F.col("original"), "left_semi"),
    )


def _find_isolated_documents(
    corpus: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``id`` and ``size`` of documents whose leading fragments rule out any link."""
    spark = corpus.sparkSession
    n_bytes = corpus.agg(F.sum(F.length("text"))).first()[0] or 0
    n_buckets = frames.choose_bucket_count(
        spark,
        n_bytes // BYTES_PER_WORD * similarity.n_leading // similarity.n_fragments,
    )

    def bucket_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in frames.coalesce_records(
            _iter_leading_postings(batches, similarity)
        ):
            # Map-side combine: emit locally shared n-grams once, with size 0, so frequent ones do not skew a bucket.
            order = np.argsort(records["gram"])
            run_starts, counts = find_runs(changes(records["gram"][order]))
            records["size"][order[run_starts[counts > 1]]] = 0
            records = records.take(np.sort(order[run_starts]))
            yield frames.bundle_records(
                records.astype(_POSTING_DTYPE), records["gram"] >> 32, n_buckets
            )

    def count_unshared_grams(bucket: pa.Table) -> pa.Table:
        postings = frames.unbundle_records(bucket, _POSTING_DTYPE)
        order = stable_argsort(postings["gram"])
        run_starts, counts = find_runs(changes(postings["gram"][order]))
        unshared = postings.take(np.sort(order[run_starts[counts == 1]]))
        unshared = unshared.compress(unshared["size"] > 0)
        run_starts, counts = find_runs(changes(unshared["id"]))
        ids = unshared["id"][run_starts]
        partial_counts = frames.make_records(
            _UNSHARED_COUNT_DTYPE,
            id=ids,
            size=unshared["size"][run_starts],
            n_unshared=counts,
        )
        return pa.table(frames.bundle_records(partial_counts, mix64(ids), n_buckets))

    def select_isolated(bucket: pa.Table) -> pa.Table:
        partial_counts = frames.unbundle_records(bucket, _UNSHARED_COUNT_DTYPE)
        table = pa.table(
            {
                name: partial_counts[name].astype(np.int64)
                for name in _UNSHARED_COUNT_DTYPE.names
            }
        )
        totals = table.group_by(["id", "size"], use_threads=False).aggregate(
            [("n_unshared", "sum")]
        )
        size = np.asarray(totals["size"])
        n_unshared = np.asarray(totals["n_unshared_sum"])
        return totals.filter(
            100 * (size - n_unshared) < similarity.percent * size
        ).select(["id", "size"])

    postings = corpus.filter("id IS NOT NULL").mapInArrow(
        bucket_postings, frames.BUNDLE_SCHEMA
    )
    partial_counts = frames.group_by_bucket(
        postings, _POSTING_DTYPE, n_buckets
    ).applyInArrow(count_unshared_grams, frames.BUNDLE_SCHEMA)
    return frames.group_by_bucket(
        partial_counts, _UNSHARED_COUNT_DTYPE, n_buckets
    ).applyInArrow(select_isolated, "id long, size long")


def _iter_leading_postings(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    for batch in batches:
        for rows, texts in text_batches(batch["text"]):
            grams, sizes = shingle_sets(texts, similarity.n_words)
            leading = np.flatnonzero(
                similarity.fragment_of(grams) < similarity.n_leading
            )
            counts = np.diff(np.searchsorted(leading, sizes_to_offsets(sizes)))
            ids = np.repeat(np.asarray(batch["id"][rows]), counts)
            sizes = np.repeat(sizes, counts)
            yield frames.make_records(
                _HASHED_POSTING_DTYPE, gram=grams[leading], id=ids, size=sizes
            )


def _build_segmented_sets(corpus: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Split each document's n-gram set into one segment per fragment, and add a digest for deduplicating sets."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_batches(batch["text"]):
                grams, sizes = shingle_sets(texts, similarity.n_words)
                segment_offsets = (
                    np.arange(len(sizes) + 1, dtype=np.int32) * similarity.n_fragments
                )
                segment_ids = np.repeat(
                    segment_offsets[:-1], sizes
                ) + similarity.fragment_of(grams)
                segments = to_lists(
                    grams.view(np.int64),
                    np.bincount(segment_ids, minlength=segment_offsets[-1]),
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"][rows],
                        "size": sizes,
                        "digest": [
                            xxhash.xxh3_128_digest(doc_grams)
                            for doc_grams in np.split(grams, np.cumsum(sizes)[:-1])
                        ],
                        "segments": pa.ListArray.from_arrays(segment_offsets, segments),
                    }
                )

    return corpus.mapInArrow(
        segment_batches,
        "id long, size long, digest binary, segments array<array<long>>",
    )


def _build_prefix_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index each set by its rarest shared n-grams. ``rest`` counts its shared n-grams from that position onward."""
    postings = sets.select("id", F.explode(F.flatten("segments")).alias("gram"))
    frequencies = materialize(postings.groupBy("gram").count().filter("count > 1"))
    # Pack frequency and hash into one sort key, frequency first. Collisions only add extra candidates.
    token = F.shiftleft(F.ceil(16 * F.log2("count")), 53) + F.shiftrightunsigned(
        "gram", 11
    )
    shared = (
        postings.join(frequencies, "gram")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(token)).alias("tokens"))
    )
    n_shared = F.size("tokens")
    min_overlap = F.ceil(F.col("size") * similarity.percent / 100)
    prefix = F.slice(
        "tokens", 1, F.greatest(n_shared - min_overlap + 1, F.lit(0)).cast("int")
    )
    return (
        shared.join(sets.select("id", "size"), "id")
        .select(
            "id",
            "size",
            n_shared.cast("long").alias("n_shared"),
            prefix.alias("prefix"),
        )
        .select(
            "id", "size", "n_shared", F.posexplode("prefix").alias("place", "token")
        )
        .select(
            "token", "id", "size", (F.col("n_shared") - F.col("place")).alias("rest")
        )
    )


def _label_components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute connected component labels for distinct sets.

    Each iteration selects probe documents and compares them with all candidates outside their current component.
    The probes are then removed, so no pair is counted twice. A token is resolved once all documents left in its
    posting list belong to one component.
    """
    postings = materialize(_build_prefix_postings(sets, similarity))
    labels = create_local_dataframe(sets.sparkSession, [], "id long, component long")
    n_probes = INITIAL_PROBES
    while True:
        labelled = postings.join(labels, "id", "left").withColumn(
            "component", F.coalesce("component", "id")
        )
        if not (tokens := lookup(_find_unresolved_tokens(labelled))).count():
            return labels
        members = fragment_join.assign_blocks(
            labelled.join(tokens, "token"), _is_probe(n_probes)
        )
        links = materialize_with_cleanup(
            sets.sparkSession,
            lambda: _find_links(members, sets, similarity).select("first", "second"),
        )
        if links.count():
            labels = build_lookup_with_cleanup(
                sets.sparkSession, lambda: connected_components(labels.union(links))
            )
        postings = members.filter("NOT probe").select(postings.columns)
        n_probes = n_probes * PROBE_GROWTH_FACTOR


def _find_unresolved_tokens(postings: DataFrame) -> DataFrame:
    """Return the tokens whose postings span multiple components.

    Each row has the token's ``largest`` component, the number of documents outside it (``n_outside``), and the
    document with the highest ``rest / size`` ratio (``centre``).
    """
    centrality = F.struct((F.col("rest") / F.col("size")).alias("share"), "id")
    component_stats = postings.groupBy("token", "component").agg(
        F.count("*").alias("n"), F.max(centrality).alias("centre")
    )
    tokens = component_stats.groupBy("token").agg(
        F.sum("n").alias("n_postings"),
        F.max(F.struct("n", "component"))["component"].alias("largest"),
        (F.sum("n") - F.max("n")).alias("n_outside"),
        F.max("centre")["id"].alias("centre"),
    )
    return tokens.filter("n_outside > 0")


def _is_probe(n_probes: int) -> Column:
    """Return an aggregate expression that is true if a document is its most frequent token's centre or is sampled.

    Sampling selects about ``n_probes`` of the documents outside a token's largest component, or all of them if no
    token has more than that.
    """
    is_centre = F.max_by(
        F.col("id") == F.col("centre"), F.struct("n_postings", "token")
    )
    population_size = F.max(
        F.when(F.col("component") != F.col("largest"), F.col("n_outside"))
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("id"), 11) / float(1 << 53)
    return is_centre | F.coalesce(
        uniform_hash * population_size <= n_probes, F.lit(False)
    )


def _find_links(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    partial_overlaps = fragment_join.partial_overlaps(members, sets, similarity.percent)
    return fragment_join.aggregate_overlaps(partial_overlaps, similarity.percent)
