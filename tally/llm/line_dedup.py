"""Fuzzy line de-duplication: of all lines that say nearly the same, one stays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.buckets import bucket_links
from tally.llm.components import connected_components
from tally.llm.hashing import band_count, band_keys, character_grams, sequence_hash, small_batches, split_words, text_blocks
from tally.llm.membership import free_name, id_filter, may_hold, maybe_in
from tally.llm.similarity import similar_classes
from tally.llm.storage import stored


def _lines(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines of a text column, with the row and the number within the row of each."""
    split = pc.split_pattern(column.fill_null(""), "\n")
    counts = np.asarray(split.value_lengths())
    row = np.repeat(np.arange(len(counts)), counts)
    return split.flatten(), row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def _line_ids(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each line's words, and a mask of the lines that have any."""
    ids, filled = [np.empty(0, np.int64)], [np.empty(0, bool)]
    for block in text_blocks(lines, 1 << 18):
        words = split_words(block, lower=True)
        ids.append(sequence_hash(words.hashes, words.bounds).view(np.int64))
        filled.append(np.diff(words.bounds) > 0)
    return np.concatenate(ids), np.concatenate(filled)


def dedupe_lines(docs: DataFrame, gram: int = 5, similarity: float = 0.8, recall: float = 0.99, rows: int = 7) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_removed``, the number of lines taken from each row.

    ``docs`` has ``doc_id`` (long) and ``text``; a column ``n_chars`` is kept in step with the text and all others are
    passed on, but for an ``n_removed`` of its own, which is replaced. Lines end at a newline. Two lines are alike when they have the same words (A-Z read as a-z), or when
    the Jaccard similarity of their sets of ``gram``-byte runs is at least ``similarity``; lines connected by such
    pairs form a component, of which the occurrence with the smallest ``doc_id``, then line number, stays. A changed
    letter breaks ``gram`` runs, so short runs let lines from about 50 bytes on differ by one typo. ``recall`` is the
    wanted chance to find a pair that is just similar enough; the more ``rows`` a bucket key has, the rarer two unrelated
    lines of one language share one.

    Lines without words always stay. A document may lose all its lines; its row stays, with an empty text. Rows
    without ``doc_id`` or text are passed on unchanged; rows that repeat an id lose the same line numbers.
    """
    bands = band_count(similarity, rows, recall)
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lines, row, number = _lines(batch.column("text"))
            ids, filled = _line_ids(lines)
            yield pa.record_batch({"doc_id": np.asarray(batch.column("doc_id"))[row[filled]],
                                   "line_no": number[filled].astype(np.int32), "line": ids[filled]})

    def once(lines: pa.Array) -> tuple[pa.Array, np.ndarray]:
        ids, filled = _line_ids(lines)
        kept, index = np.unique(ids[filled], return_index=True)
        return lines.take(pa.array(np.flatnonzero(filled)[index])), kept

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lines, ids = once(_lines(batch.column("text"))[0])
            for block in text_blocks(lines, 1 << 18):
                found = band_keys(*character_grams(block, gram), bands, rows).view(np.int64)
                yield pa.record_batch({
                    "id": ids[block.first_row:block.first_row + len(found)],
                    "keys": pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * bands), pa.array(found.reshape(-1)))})

    def line_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lines, ids = once(_lines(batch.column("text"))[0])
            some = may_hold(sent.value, ids)
            yield pa.record_batch({"line": ids[some], "text": lines.filter(pa.array(some))})

    def gram_sets(column: pa.ChunkedArray) -> list[np.ndarray]:
        sets = []
        for block in text_blocks(column, 1 << 18):
            grams, bounds = character_grams(block, gram)
            sets += [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        return sets

    groups = stored(connected_components(bucket_links(texts, keys)), "line-groups")
    sent = id_filter(groups.select("id"), hashed=True)
    suspects = texts.mapInArrow(line_texts, "line long, text string")
    found = suspects.join(groups, F.col("line") == F.col("id"))
    members = found.groupBy("id", "component").agg(F.min("text").alias("grams")).withColumn("n_grams", F.octet_length("grams"))
    classes = similar_classes(stored(members, "line-texts"), similarity, gram_sets).select(F.col("id").alias("line"), "class")

    placed = stored(texts.mapInArrow(places, "doc_id long, line_no int, line long"), "lines")
    classed = placed.join(classes, "line", "left").select(F.coalesce("class", "line").alias("class"), "doc_id", "line_no")
    first = classed.groupBy("class").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n")).where("n > 1")
    line_doc, lines_out = free_name(docs, "line_doc"), free_name(docs, "lines_out")
    removed = stored(classed.join(first.select("class", "first"), "class")
               .where("struct(doc_id, line_no) != first")
               .groupBy(F.col("doc_id").alias(line_doc)).agg(F.collect_set("line_no").alias(lines_out)), "lines-out")

    # Plain columns cut the texts: a Python step would hold whole batches of them once more in every task.
    left_out = F.coalesce(lines_out, F.array().cast("array<int>"))
    lines = F.split("text", "\n")
    numbers = F.sequence(F.lit(0), F.size(lines) - 1)
    kept = F.transform(F.array_except(numbers, left_out), lambda i: F.get(lines, i))
    text = F.when(F.size(left_out) > 0, F.array_join(kept, "\n")).otherwise(F.col("text"))

    plain = docs.drop("n_removed")
    maybe = free_name(docs, "maybe")
    marked = plain.withColumn(maybe, maybe_in(F.col("doc_id").cast("long"), id_filter(removed.select(line_doc))))
    joined = marked.where(F.col(maybe)).drop(maybe).join(removed, F.col("doc_id") == F.col(line_doc), "left").drop(line_doc)
    whole = marked.where(~F.col(maybe)).drop(maybe).withColumn("n_removed", F.lit(0))
    result = whole.unionByName(joined.withColumns({"text": text, "n_removed": F.size(left_out)}).drop(lines_out))
    return result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else result
