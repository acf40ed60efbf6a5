"""Account documents: one pretty-printed JSON file per account.

A document is ``{"saldo": number, "historico": [{"id", "data", "tipo", "valor",
"descricao"}, ...]}``, entries newest first; the account key is the number in
the file name (``conta_<account>.json``). Documents are parsed with Spark's
VARIANT type and their entry arrays handled with higher-order functions inside
each row, so checking a document needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.time import epoch_second, iso_utc_millis
from tally.llm.storage import open_store, stored
from tally.sources.balance_maps import variant_number

# Entry type words of the document format and the ledger type each stands for.
DOC_TYPES = {"deposito": "deposit", "levantamento": "withdrawal"}
_ISO_MILLIS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
_MIN_LONG = -(2**63)
_PART_SECONDS = 30 * 86_400
# Folders that hold a table's documents: file systems are slow, or refuse, to keep millions of files in one.
FOLDERS = 1000


def _parse(content: Column) -> Column:
    return F.try_parse_json(content)


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _text(v: Column) -> Column:
    """A JSON string as text; null for any other value."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def account_of(file_name: Column) -> Column:
    key = F.regexp_extract(file_name, r"conta_(.*)\.json", 1)
    return F.when(key != "", key)


def _entry_type(e: Column) -> Column:
    word = _text(F.try_variant_get(e, "$.tipo", "variant"))
    return F.element_at(F.create_map(*[F.lit(x) for kv in DOC_TYPES.items() for x in kv]), word)


def _entry_amount(e: Column) -> Column:
    return variant_number(F.try_variant_get(e, "$.valor", "variant"))


def _is_positive(e: Column) -> Column:
    """Whether the entry's value is a number above zero, before it is rounded to cents."""
    return (_entry_amount(e) >= 0) & (F.try_variant_get(e, "$.valor", "double") > 0)


def _entry_time(e: Column) -> Column:
    text = _text(F.try_variant_get(e, "$.data", "variant"))
    # Text to timestamp_ntz is a zone-free cast; an impossible date gives null.
    return F.when(text.rlike(_ISO_MILLIS), F.substring(text, 1, 23).try_cast("timestamp_ntz"))


def _parsed(docs: DataFrame) -> DataFrame:
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return docs.select("file_name", account_of(F.col("file_name")).alias("account"),
                       _parse(F.col("content")).alias("_v"))


def unreadable_documents(docs: DataFrame) -> DataFrame:
    """Documents whose content is not a JSON object, for quarantine."""
    parsed = _parsed(docs)
    return parsed.where(~_is_object(F.col("_v"))).select("file_name", "account")


def import_account_documents(docs: DataFrame) -> DataFrame:
    """One row per entry of each readable document, types translated and each entry checked.

    A readable document with an empty or missing list gives one row with null
    entry fields, pos and status.
    """
    parsed = _parsed(docs).where(_is_object(F.col("_v")))
    entries = F.try_variant_get(F.col("_v"), "$.historico", "array<variant>")
    staged = parsed.select(
        "account", "file_name",
        variant_number(F.try_variant_get(F.col("_v"), "$.saldo", "variant")).alias("stated_balance"),
        F.posexplode_outer(entries).alias("pos", "_e"))
    entry_id = _text(F.try_variant_get(F.col("_e"), "$.id", "variant"))
    with_fields = staged.select(
        "account", "file_name", "stated_balance", "pos",
        entry_id.alias("entry_id"), _entry_time(F.col("_e")).alias("created_at"),
        _entry_type(F.col("_e")).alias("type"), _entry_amount(F.col("_e")).alias("amount"),
        _text(F.try_variant_get(F.col("_e"), "$.descricao", "variant")).alias("description"))
    first = F.min("pos").over(Window.partitionBy("file_name", "entry_id"))
    repeated = F.col("entry_id").isNotNull() & (first < F.col("pos"))
    status = (F.when(F.col("pos").isNull(), F.lit(None))
              .when(F.col("type").isNull(), "invalid_type")
              .when(F.coalesce(F.col("amount") <= 0, F.lit(True)), "invalid_amount")
              .when(F.col("created_at").isNull(), "invalid_time")
              .when(repeated, "duplicate_entry_id")
              .otherwise("ok"))
    return with_fields.select("account", "file_name", "stated_balance", F.col("pos").cast("int").alias("pos"),
                              "entry_id", "created_at", "type", "amount", "description", status.alias("status"))


def document_balance_check(docs: DataFrame) -> DataFrame:
    """Stated balance of each document against the signed sum of its valid entries."""
    parsed = _parsed(docs)
    v = F.col("_v")
    entries = F.coalesce(F.try_variant_get(v, "$.historico", "array<variant>"), F.array().cast("array<variant>"))
    signed = F.transform(entries, lambda e: F.when(
        _is_positive(e),
        F.when(_entry_type(e) == "deposit", _entry_amount(e))
         .when(_entry_type(e) == "withdrawal", -_entry_amount(e))))
    counted = F.filter(signed, lambda x: x.isNotNull())
    computed = F.aggregate(counted, F.lit(0).cast("decimal(28,2)"), lambda acc, x: (acc + x).cast("decimal(28,2)"))
    readable = _is_object(v)
    stated = variant_number(F.try_variant_get(v, "$.saldo", "variant"))
    out = parsed.select(
        "file_name", "account", readable.alias("_ok"),
        F.when(readable, stated).alias("stated_balance"),
        F.when(readable, computed).alias("computed_balance"),
        F.when(readable, F.size(entries)).cast("int").alias("n_entries"),
        F.when(readable, F.size(entries) - F.size(counted)).cast("int").alias("n_bad"))
    status = (F.when(~F.col("_ok"), "unreadable")
              .when(F.col("stated_balance").isNull(), "missing_balance")
              .when(F.col("stated_balance") != F.col("computed_balance"), "mismatch")
              .when(F.col("n_bad") > 0, "bad_entries")
              .otherwise("ok"))
    return out.select("file_name", "account", "stated_balance", "computed_balance", "n_entries", "n_bad",
                      status.alias("status"))


def document_parts(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """The JSON documents of all accounts with ledger rows, in parts: ``file_name``, ``part`` and ``content``.

    A document is its parts' content in the order of ``part``: balance and history, newest first. A part holds the rows of
    thirty days, so the long history of a busy account is put into text by many tasks.
    """
    known = accounts.select(F.col("id").alias("account_id")).distinct()
    rows = ledger.join(known, "account_id", "left_semi")
    second = F.coalesce(epoch_second(F.col("created_at")), F.lit(_MIN_LONG))
    entry = F.to_json(F.struct(
        F.col("id").cast("string").alias("id"), iso_utc_millis(F.col("created_at")).alias("data"),
        F.when(F.col("type") == "deposit", "deposito").otherwise("levantamento").alias("tipo"),
        F.col("amount").cast("decimal(18,2)").alias("valor"), F.col("description").alias("descricao")), {"ignoreNullFields": "false"})
    signed = F.when(F.col("type") == "deposit", F.col("amount")).otherwise(-F.col("amount"))
    parts = stored(rows.groupBy("account_id", (-F.floor(second / F.lit(_PART_SECONDS))).alias("part")).agg(
        F.sum(signed).alias("_moved"),
        F.sort_array(F.collect_list(F.struct(second.alias("k1"), F.col("id").alias("k2"), entry.alias("text"))), asc=False).alias("_es"))
        .select("account_id", "part", "_moved", F.concat_ws(",", F.col("_es.text")).alias("_text")), "document-parts")
    whole = parts.groupBy("account_id").agg(F.sum("_moved").cast("decimal(28,2)").cast("string").alias("_saldo"),
                                            F.min("part").alias("_first"), F.max("part").alias("_last"))
    start = F.when(F.col("part") == F.col("_first"), F.concat(F.lit('{"saldo":'), "_saldo", F.lit(',"historico":['))).otherwise(",")
    end = F.when(F.col("part") == F.col("_last"), "]}").otherwise("")
    return parts.join(whole, "account_id").select(
        F.concat(F.lit("conta_"), F.col("account_id").cast("string"), F.lit(".json")).alias("file_name"), "part",
        F.concat(start, "_text", end).alias("content"))


def whole_documents(parts: DataFrame) -> DataFrame:
    """One row per document, ``file_name`` and ``content``, from its parts."""
    grouped = parts.groupBy("file_name").agg(F.sort_array(F.collect_list(F.struct("part", "content"))).alias("_parts"))
    return grouped.select("file_name", F.concat_ws("", F.col("_parts.content")).alias("content"))


def export_account_documents(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """One JSON document per account with ledger rows: balance and history newest first."""
    return whole_documents(document_parts(accounts, ledger))


def write_account_documents(docs: DataFrame, path: str) -> None:
    """Write each document as its own text file under its file name, in one of ``FOLDERS`` folders.

    ``docs`` has ``file_name`` and ``content``, and ``part`` where a document comes in parts. These are written one after
    another, so no task holds a long document. A file gets its name when it is complete.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(path)
        attempt, made = TaskContext.get().taskAttemptId(), set()
        name = file = target = None
        names = []

        def close() -> None:
            if file is not None:
                file.close()
                store.move(f"{target}-{attempt}", target)
                names.append(name)

        for batch in batches:
            for next_name, content in zip(batch.column("file_name").to_pylist(), batch.column("content")):
                if next_name != name:
                    close()
                    name, folder = next_name, f"{root}/{crc32(next_name.encode()) % FOLDERS:03d}"
                    if folder not in made:
                        store.create_dir(folder, recursive=True)
                        made.add(folder)
                    target = f"{folder}/{name}"
                    file = store.open_output_stream(f"{target}-{attempt}", compression=None)
                file.write(content.as_buffer())
        close()
        yield pa.record_batch([pa.array(names, pa.string())], names=["file_name"])

    parts = docs if "part" in docs.columns else docs.withColumn("part", F.lit(0))
    tasks = docs.sparkSession.sparkContext.defaultParallelism * 4
    ordered = parts.select("file_name", "part", F.coalesce("content", F.lit("")).alias("content")).repartition(tasks, "file_name")
    stored(ordered.sortWithinPartitions("file_name", "part").mapInArrow(write, "file_name string"), "written-documents")


def read_document_files(spark, folder: str) -> DataFrame:
    """A folder of account JSON files as ``file_name, content`` rows.

    Each file is read whole (one row per file). Its document name is the file's
    own name (``conta_<account>.json``), or, for files in a folder named
    ``file_name=...``, the name given there.
    """
    files = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(folder)
    from_folder = F.regexp_extract(F.col("_metadata.file_path"), r"file_name=([^/]+)/[^/]*$", 1)
    name = F.when(from_folder != "", F.url_decode(from_folder)).otherwise(F.col("_metadata.file_name"))
    return files.select(name.alias("file_name"), F.col("value").alias("content"))
