"""Near-duplicate documents: a Jaccard join on word n-grams.

Documents that share most of their five-word runs are copies of each other with small edits. MinHash
bands bring them together; full n-gram sets then decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.buckets import bucket_links
from tally.llm.components import connected_components
from tally.llm.hashing import band_count, band_keys, mix, sequence_hash, small_batches, split_words, text_blocks, word_grams
from tally.llm.membership import id_filter, maybe_in
from tally.llm.similarity import MOST_SENT, similar_classes
from tally.llm.storage import stored


def near_duplicate_documents(docs: DataFrame, words: int = 5, similarity: float = 0.8, recall: float = 0.995,
                             rows: int = 8) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links`` and ``n_copies``.

    ``docs`` has ``doc_id`` (long) and ``text``. Words are runs without blanks, A-Z read as a-z. Two texts are
    linked when the Jaccard similarity of their sets of ``words``-word runs is at least ``similarity``; a text
    with fewer words is one run. ``class_id`` is the smallest ``doc_id`` of the connected documents,
    ``n_links`` counts the other, different texts linked to the document's own, ``n_copies`` the documents with
    exactly its words. The number of bands follows from ``recall``, the wanted chance to find a pair that is
    just similar enough; more similar pairs are found more surely.

    Exact copies are joined by a hash of their words first, so a text counts once however often it occurs. Texts
    without words are no copies of each other: each is its own class. Rows without ``doc_id`` are left out; rows
    that repeat an id count as one document. Other columns are ignored.
    """
    bands = band_count(similarity, rows, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = np.asarray(batch.column("doc_id"))
            for block in text_blocks(batch.column("text")):
                found = split_words(block, lower=True)
                grams, bounds = word_grams(found, words)
                counts = np.diff(bounds)
                keys = band_keys(grams, bounds, bands, rows).view(np.int64).reshape(-1)
                ends = np.concatenate([[0], np.cumsum((counts > 0) * bands)]).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": ids[block.first_row:block.first_row + len(counts)],
                    "first_hash": sequence_hash(found.hashes, found.bounds).view(np.int64),
                    "second_hash": sequence_hash(mix(found.hashes), found.bounds).view(np.int64),
                    "n_grams": counts.astype(np.int64),
                    "keys": pa.ListArray.from_arrays(pa.array(ends), pa.array(keys)),
                })

    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    signed = stored(texts.mapInArrow(
        sign, "doc_id long, first_hash long, second_hash long, n_grams long, keys array<long>"), "signed-documents")
    same = ["first_hash", "second_hash"]
    firsts = signed.where("n_grams > 0").groupBy(*same).agg(F.min("doc_id").alias("text_id"), F.count("*").alias("n_copies"))
    firsts = stored(firsts, "first-copies")
    different = signed.join(firsts.select(*same, F.col("text_id").alias("doc_id")), [*same, "doc_id"], "left_semi")
    groups = stored(connected_components(bucket_links(different.select(F.col("doc_id").alias("id"), "keys"))), "candidate-groups")

    def gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = []
            for block in text_blocks(batch.column("text")):
                grams, bounds = word_grams(split_words(block, lower=True), words)
                sets += [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch({"id": batch.column("id"), "component": batch.column("component"),
                                   "n_grams": pa.array([len(s) for s in sets], pa.int64()),
                                   "grams": pa.array([s.tobytes() for s in sets], pa.binary())})

    # Few groups go to every task, which then runs one Python step and not two. Many are joined, and a filter keeps other texts at home.
    few = groups.count() <= MOST_SENT
    suspects = texts if few else texts.where(maybe_in(F.col("doc_id"), id_filter(groups.select("id"))))
    members = suspects.join(F.broadcast(groups) if few else groups, suspects.doc_id == groups.id).select("id", "component", "text")
    sets = stored(members.mapInArrow(gram_sets, "id long, component long, n_grams long, grams binary"), "gram-sets")
    classes = similar_classes(sets, similarity)
    known = firsts.join(classes, firsts.text_id == classes.id, "left").select(
        *same, F.coalesce("class", "text_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    return (signed.select("doc_id", *same).join(known, same, "left").groupBy("doc_id").agg(
        F.coalesce(F.min("class_id"), "doc_id").alias("class_id"), F.coalesce(F.max("n_links"), F.lit(0)).alias("n_links"),
        F.coalesce(F.max("n_copies"), F.lit(1)).alias("n_copies")))
