"""Exact Jaccard similarity self-join of documents on their word shingles.

The join uses prefix filtering: with shingles sorted by ascending frequency, two similar sets must
share a token in their prefixes. Documents are grouped by prefix token, and each candidate pair is
filtered and verified only once, at its first shared token. Candidate pairs are never shuffled.

A large cluster of near-duplicates would still take quadratic time, so each document is first
compared with a single leader, the most representative document that shares a prefix token with it.
This connects most of a cluster in linear time, and the full join skips already connected pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from lanegauge.llm.copies import find_exact_duplicates
from lanegauge.llm.prefix_filter import link_similar_sets
from lanegauge.llm.shingles import compute_fingerprints, build_token_lists
from lanegauge.llm.tiles import assign_blocks, link_in_tiles, with_links
from lanegauge.operators.sieve import bloom_semi_join, bloom_anti_join
from lanegauge.sources.scratch import materialize

# Fixed cost that each document adds to a block's load, on top of its token count.
_ROW_LOAD_OVERHEAD = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingles have at least ``percent``% Jaccard similarity.

    Shingles are counted in buckets of ``bucket_size``, and blocks of ``block_tokens`` tokens are
    compared two at a time. Both settings bound task memory and never affect the result.

    A text shorter than ``width`` words is a single shingle. Null texts and texts with no words
    match nothing. Rows that share a ``doc_id`` are treated as one document, represented by one of
    their texts, chosen deterministically. Rows with a null id are ignored.
    """

    width: int = 5
    percent: int = 75
    bucket_size: int = 2**19
    block_tokens: int = 2**19

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "the width must be positive, and the percentage from 1 to 100"
            )

    def groups(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return ``n_shingles`` and ``component_id`` for each ``doc_id``.

        ``component_id`` is the smallest id in the document's connected component. ``count_links``
        adds ``n_links``, the number of directly linked documents, which takes time quadratic in
        the size of a near-duplicate cluster.
        """
        return self._linked(docs, count_links).select(
            col("id").alias("doc_id"),
            col("size").alias("n_shingles"),
            "component_id",
            *(["n_links"] if count_links else []),
        )

    def one_of_each_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one row for each cluster's smallest id, keeping null ids and all columns."""
        doc_id = col("doc_id").cast("bigint")
        is_canonical = col("id") == col("component_id")
        duplicate_ids = materialize(
            self._linked(docs, every_link=False)
            .filter(~is_canonical | (col("n_rows") > 1))
            .select(
                col("id").alias("doc_id"),
                when(is_canonical, col("version")).alias("stays"),
            )
        )
        docs_with_id = docs.filter(doc_id.isNotNull())
        candidates = bloom_semi_join(docs_with_id, duplicate_ids, [doc_id]).select(
            struct("*").alias("row"),
            doc_id.alias("id"),
            xxhash64("text").alias("version"),
        )
        row_number = F.row_number().over(
            Window.partitionBy("id").orderBy(to_json("row"))
        )
        deduplicated = (
            candidates.join(duplicate_ids, col("id") == col("doc_id"), "left")
            .filter("doc_id IS NULL OR version = stays")
            .withColumn("copy", row_number)
            .filter("copy = 1")
        )
        unaffected = bloom_anti_join(docs_with_id, duplicate_ids, [doc_id])
        return unaffected.union(deduplicated.select("row.*")).union(
            docs.filter(doc_id.isNull())
        )

    def _linked(self, docs: DataFrame, every_link: bool) -> DataFrame:
        texts = docs.filter(isnotnull("doc_id")).select(
            col("doc_id").cast("bigint").alias("id"),
            xxhash64("text").alias("version"),
            "text",
        )
        fingerprints = compute_fingerprints(texts, self.width, self.bucket_size)
        duplicates = find_exact_duplicates(fingerprints)
        token_lists = build_token_lists(
            texts, fingerprints, duplicates, self.width, self.percent, self.bucket_size
        )
        entries = self._prefix_entries(token_lists)
        leaders = materialize(
            entries.groupBy("id", "load").agg(F.max("typical").alias("leader"))
        )

        def find_links(cells: DataFrame) -> DataFrame:
            blocks = assign_blocks(cells, ["home"], self.block_tokens).join(
                token_lists, "id"
            )
            kernel = partial(
                link_similar_sets, percent=self.percent, every_link=every_link
            )
            return link_in_tiles(blocks, ["home"], kernel)

        doc_id = col("id")
        leader_id = col("leader.id")
        if every_link:
            known_groups = leaders.withColumns({"group": doc_id, "tried": doc_id})
            return with_links(
                duplicates.members,
                find_links(_build_token_cells(entries, known_groups)),
            )

        leader_links = find_links(_build_leader_cells(leaders))
        matched_followers = leader_links.filter("NOT resident").select(
            "id", lit(True).alias("follows")
        )
        known_groups = leaders.join(matched_followers, "id", "left").withColumns(
            {
                "group": when(col("follows"), leader_id).otherwise(doc_id),
                "tried": leader_id,
            }
        )
        remaining_links = find_links(_build_token_cells(entries, known_groups))
        return with_links(duplicates.members, leader_links.union(remaining_links))

    def _prefix_entries(self, lists: DataFrame) -> DataFrame:
        """Materialize the prefix index, with one row per ``id`` and prefix ``token``.

        ``typical`` is the most representative document with that token in its prefix. The
        positional filter is applied against all such documents at once: an entry is dropped if the
        token occurs too late in its list to match even the smallest of them, or too late in all of
        their lists to match this document.
        """
        size, remaining = col("size"), col("rest")
        commonness = aggregate(
            "tokens",
            lit(0.0),
            lambda acc, token: acc + token.weight * (1 - 1 / token.frequency),
        )
        entries = (
            lists.withColumn(
                "standing", struct((commonness / size).alias("commonness"), "id")
            )
            .withColumn("load", F.size("tokens") + _ROW_LOAD_OVERHEAD)
            .select("id", size, "standing", "load", inline("tokens"))
            .filter(100 * remaining >= self.percent * size)
            .withColumn("room", (100 + self.percent) * remaining - self.percent * size)
        )
        token_stats = materialize(
            entries.groupBy("token")
            .agg(
                F.max("standing").alias("typical"),
                F.min(size).alias("least_size"),
                F.max("room").alias("most_room"),
                count("*").alias("holders"),
            )
            .filter("holders > 1")
        )
        return materialize(
            entries.join(token_stats, "token")
            .filter(col("room") >= self.percent * col("least_size"))
            .filter(col("most_room") >= self.percent * size)
            .select("id", "load", "token", "typical")
        )


def _build_leader_cells(leaders: DataFrame) -> DataFrame:
    """Build one comparison cell per leader, with its followers as non-resident rows."""
    followers = leaders.select(col("leader.id").alias("home"), "id", "load").filter(
        "id <> home"
    )
    leader_rows = followers.select(
        "home", col("home").alias("id"), lit(1).alias("load")
    ).distinct()
    return followers.union(leader_rows).withColumns(
        {
            "resident": col("id") == col("home"),
            "group": col("id"),
            "tried": col("id"),
            "homed": lit(None).cast("array<bigint>"),
        }
    )


def _build_token_cells(entries: DataFrame, known: DataFrame) -> DataFrame:
    """Materialize the comparison cells of the full join, for tokens that span multiple groups.

    A token's cell key, ``home``, is the top-ranked leader across the documents that contain it.
    Co-occurring tokens therefore share a cell, and a document is shuffled there once for all of
    its tokens in that cell, listed in ``homed``. Members of that leader's group are non-resident,
    since they do not need to be compared with each other.
    """
    entries_with_group = entries.select("id", "token").join(known, "id")
    token_cells = materialize(
        entries_with_group.groupBy("token")
        .agg(
            F.max("leader").id.alias("home"),
            (F.min("group") < F.max("group")).alias("divided"),
        )
        .filter("divided")
    )
    return materialize(
        entries_with_group.join(token_cells, "token")
        .groupBy("home", "id", "load", "group", "tried")
        .agg(collect_list("token").alias("homed"))
        .withColumn("resident", col("group") != col("home"))
    )
