"""Drop lines that many documents share, such as menus, notices and licence lines.

Lines travel as hashes with their document and position, never as text.  They
are range-partitioned by hash and document and sorted by position, so each
line's first occurrence in a document streams by once and counts that document.
What comes back for a document is a bitmap of the lines it keeps, 64 lines to a
number, or null where it keeps all.  A line of very many documents is counted
in parts, since its occurrences are spread over the ranges of their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import staged, table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SPACE = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    ascii_only = F.length(line) == F.octet_length(line)
    return F.btrim(F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER)), F.lit(_SPACE))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_bitmaps(docs: DataFrame, min_documents: int = 10, min_length: int = 1,
                 id_col: str = "doc_id", text_col: str = "text", keep_first: bool = False) -> DataFrame:
    """Find lines in at least ``min_documents`` documents; return what each document keeps.

    Columns: ``id_col``, ``text_hash``, ``n_dropped`` and ``keep``, whose number i
    has bit j set where line 64 i + j stays.  Only documents that lose a line have
    a row.  Rows that repeat a document, id and text alike, count as one document.
    Keys shorter than ``min_length`` code points are never dropped.  With
    ``keep_first``, neither is a line's first occurrence by document and position.
    """
    line = F.col("_line")
    key = line_key(line)
    occurrences = staged(
        docs.select(id_col, F.xxhash64(text_col).alias("text_hash"), F.posexplode(_lines(F.col(text_col))).alias("_at", "_line"))
        .select(id_col, "text_hash", "_at", F.when(F.length(key) >= min_length, F.xxhash64(key)).alias("_key"),
                F.xxhash64(F.lit(1), key).alias("_more")), "lines")
    of_document = ["_key", "_more", id_col, "text_hash"]
    streamed = Window.partitionBy(*of_document).orderBy("_at")
    firsts = (occurrences.where("_key is not null").repartitionByRange(*of_document)
              .withColumn("_nth", F.row_number().over(streamed)).where("_nth = 1"))
    place = F.struct(id_col, "text_hash", "_at")
    first = [F.min(place).alias("_first")] if keep_first else []
    common = (firsts.groupBy("_key", "_more").agg(F.count("*").alias("_documents"), *first)
              .where(F.col("_documents") >= min_documents).drop("_documents").withColumn("_drop", F.lit(1)))
    stays = F.col("_drop").isNull()
    if keep_first:
        stays |= place.eqNullSafe(F.col("_first"))
    bit = F.when(stays, F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_at") % 64)).otherwise(0)
    numbers = (occurrences.join(common, ["_key", "_more"], "left")
               .groupBy(id_col, "text_hash", F.floor(F.col("_at") / 64).alias("_number"))
               .agg(F.bit_or(bit).alias("_bits"), F.max("_at").alias("_last")))
    dropped = F.max("_last") + 1 - F.sum(F.bit_count("_bits"))
    return (numbers.groupBy(id_col, "text_hash")
            .agg(dropped.cast("long").alias("n_dropped"),
                 F.array_sort(F.collect_list(F.struct("_number", "_bits"))).getField("_bits").alias("keep"))
            .where("n_dropped > 0"))


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1,
                      id_col: str = "doc_id", text_col: str = "text", keep_first: bool = False) -> DataFrame:
    """``docs`` with common lines gone from ``text_col``, and ``n_lines`` and ``n_dropped`` added.

    A null or empty text is one empty line; a document that loses every line
    keeps an empty text.  Documents that lose nothing come back unchanged.
    With ``keep_first``, each common line stays where it occurs first.
    """
    bitmaps = line_bitmaps(docs, min_documents, min_length, id_col, text_col, keep_first).withColumnRenamed(id_col, "_id")
    joined = docs.withColumn("_hash", F.xxhash64(text_col)).join(
        bitmaps, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("text_hash")), "left")
    lines = _lines(F.col(text_col))

    def stays(_: Column, at: Column) -> Column:
        number = F.get("keep", F.floor(at / 64).cast("int"))
        return F.call_function("getbit", number, at % 64) == 1

    return (joined.withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn(text_col, F.when(F.col("keep").isNull(), F.col(text_col))
                        .otherwise(F.array_join(F.filter(lines, stays), "\n")))
            .withColumn("n_dropped", F.coalesce("n_dropped", F.lit(0)).cast("long"))
            .select(*docs.columns, "n_lines", "n_dropped"))


def common_lines_dropped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as a digest of what stays."""
    cleaned = drop_common_lines(table(sf_dir, "documents", spark).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
